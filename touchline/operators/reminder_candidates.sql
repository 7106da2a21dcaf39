-- Up to 300 players to remind for the current matchday, oldest accounts first.
WITH target AS (SELECT (SELECT min(matchday) FROM fixtures WHERE status IN ('SCHEDULED', 'TIMED') AND matchday IS NOT NULL) AS md), eligible AS (
    SELECT p.id AS user_id, s.email, p.full_name, p.created_at, t.md AS matchday
    FROM profiles p JOIN signups s ON s.id = p.id CROSS JOIN target t
    WHERE t.md IS NOT NULL AND NOT p.auto_predict_enabled
      AND NOT EXISTS (SELECT 1 FROM predictions pr JOIN fixtures f ON f.id = pr.fixture_id
                      WHERE pr.user_id = p.id AND f.matchday = t.md)
      AND NOT EXISTS (SELECT 1 FROM reminder_log l WHERE l.user_id = p.id AND l.matchday = t.md)
)
SELECT user_id, email, full_name FROM eligible ORDER BY created_at, user_id LIMIT 300
