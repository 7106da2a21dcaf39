-- Fixtures more than a day out whose preview odds are missing or older than four hours.
SELECT id, home_team, away_team, preview_synced_at AT TIME ZONE 'UTC' AS preview_synced_at
FROM fixtures
WHERE status IN ('SCHEDULED', 'TIMED') AND home_odds IS NULL
  AND kickoff_utc > TIMESTAMPTZ '2025-01-18 15:40:00+00' + INTERVAL 24 HOUR
  AND (preview_synced_at IS NULL OR preview_synced_at < TIMESTAMPTZ '2025-01-18 15:40:00+00' - INTERVAL 4 HOUR)
