-- One reminder message per candidate of the current matchday.
WITH target AS (SELECT (SELECT min(matchday) FROM fixtures WHERE status IN ('SCHEDULED', 'TIMED') AND matchday IS NOT NULL) AS md), eligible AS (
    SELECT p.id AS user_id, s.email, p.full_name, p.created_at, t.md AS matchday
    FROM profiles p JOIN signups s ON s.id = p.id CROSS JOIN target t
    WHERE t.md IS NOT NULL AND NOT p.auto_predict_enabled
      AND NOT EXISTS (SELECT 1 FROM predictions pr JOIN fixtures f ON f.id = pr.fixture_id
                      WHERE pr.user_id = p.id AND f.matchday = t.md)
      AND NOT EXISTS (SELECT 1 FROM reminder_log l WHERE l.user_id = p.id AND l.matchday = t.md)
), chosen AS (
    SELECT * FROM eligible ORDER BY created_at, user_id LIMIT 300
), greeted AS (
    SELECT *, CASE WHEN full_name IS NOT NULL AND full_name <> '' THEN full_name ELSE 'there' END AS greeting_name
    FROM chosen
)
SELECT user_id, CAST(matchday AS INTEGER) AS matchday, email AS recipient, greeting_name,
       'Gameweek ' || matchday || ' is open — predict now' AS subject,
       '<p>Hi ' || replace(replace(replace(replace(replace(greeting_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
                                   '"', '&quot;'), '''', '&#39;')
       || ',</p><p>Gameweek ' || matchday
       || ' is still missing from your sheet. Every fixture takes your pick until two hours before it starts.</p>'
       || '<p>See you on the board!</p>' AS body
FROM greeted
