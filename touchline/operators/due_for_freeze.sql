-- Fixtures entering the 24-hour window whose final odds are not frozen.
SELECT id, home_team, away_team, kickoff_utc AT TIME ZONE 'UTC' AS kickoff_utc
FROM fixtures
WHERE status IN ('SCHEDULED', 'TIMED') AND home_odds IS NULL
  AND kickoff_utc > TIMESTAMPTZ '2025-01-18 15:40:00+00' AND kickoff_utc <= TIMESTAMPTZ '2025-01-18 15:40:00+00' + INTERVAL 24 HOUR
