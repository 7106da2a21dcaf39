-- Picks visible to the longest-registered player.
WITH viewer AS (SELECT id FROM profiles ORDER BY created_at, id LIMIT 1),
     open_ids AS (SELECT id FROM fixtures WHERE status IN ('SCHEDULED', 'TIMED') AND kickoff_utc - INTERVAL 2 HOUR > TIMESTAMPTZ '2025-01-18 15:40:00+00')
SELECT p.user_id, p.fixture_id, p.pick FROM predictions p
WHERE p.user_id = (SELECT id FROM viewer) OR p.fixture_id NOT IN (SELECT id FROM open_ids)
