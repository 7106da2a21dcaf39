-- Points per player and matchday, with the running total and the rank after it.
WITH played AS (
    SELECT * FROM fixtures WHERE status = 'FINISHED' AND matchday IS NOT NULL
), picked AS (
    SELECT p.user_id, f.matchday, home_score IS NOT NULL AND away_score IS NOT NULL AS scored,
           p.pick = CASE WHEN home_score > away_score THEN 'H' WHEN home_score < away_score THEN 'A' ELSE 'D' END AS correct,
           CASE p.pick WHEN 'H' THEN home_odds WHEN 'D' THEN draw_odds ELSE away_odds END AS price,
           CASE p.pick WHEN 'D' THEN 6 ELSE 5 END AS flat
    FROM predictions p JOIN played f ON f.id = p.fixture_id
), totals AS (
    SELECT r.id AS user_id, d.matchday,
           coalesce(sum(CASE WHEN price IS NULL THEN flat ELSE least(greatest(round(price * 2, 0), 4), 10) END)
                    FILTER (correct AND scored), 0)::BIGINT AS points,
           count(*) FILTER (correct) AS correct_picks
    FROM profiles r CROSS JOIN (SELECT DISTINCT matchday FROM played) d
    LEFT JOIN picked s ON s.user_id = r.id AND s.matchday = d.matchday
    GROUP BY ALL
), running AS (
    SELECT *, sum(points) OVER (PARTITION BY user_id ORDER BY matchday)::BIGINT AS total_points FROM totals
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY matchday ORDER BY total_points DESC) AS rank FROM running
)
SELECT user_id, matchday, points, correct_picks, total_points, rank,
       lag(rank) OVER (PARTITION BY user_id ORDER BY matchday) - rank AS rank_change
FROM ranked
