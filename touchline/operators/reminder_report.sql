-- Per matchday: players tried, players reached and the first five failures.
WITH r AS (SELECT DISTINCT ON (seq) * FROM reminder_receipts ORDER BY seq),
fails AS (
    SELECT matchday, list(user_id ORDER BY seq) AS first_failures FROM (
        SELECT * FROM r WHERE ok = FALSE QUALIFY row_number() OVER (PARTITION BY matchday ORDER BY seq) <= 5
    ) GROUP BY matchday
)
SELECT r.matchday, count(DISTINCT r.user_id) AS candidates, count(DISTINCT r.user_id) FILTER (WHERE r.ok) AS sent,
       coalesce(any_value(f.first_failures), []) AS first_failures
FROM r LEFT JOIN fails f ON f.matchday = r.matchday
GROUP BY r.matchday
