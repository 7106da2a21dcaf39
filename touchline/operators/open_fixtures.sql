-- Fixtures that still accept picks.
SELECT id, matchday, kickoff_utc AT TIME ZONE 'UTC' AS kickoff_utc
FROM fixtures
WHERE status IN ('SCHEDULED', 'TIMED') AND kickoff_utc - INTERVAL 2 HOUR > TIMESTAMPTZ '2025-01-18 15:40:00+00'
