-- Fixture count, last sync, data age and the too-soon and stale flags.
WITH h AS (
    SELECT count(*) AS fixtures, max(synced_at) AS last_sync,
           CASE WHEN max(synced_at) IS NULL THEN 999999
                ELSE CAST(round((epoch_us(TIMESTAMPTZ '2025-01-18 15:40:00+00') - epoch_us(max(synced_at))) / 1000000.0) AS INTEGER) END AS age_seconds
    FROM fixtures
)
SELECT CAST(fixtures AS BIGINT) AS fixtures, last_sync AT TIME ZONE 'UTC' AS last_sync, age_seconds,
       age_seconds < 60 AS too_soon, age_seconds > 1200 AS stale
FROM h
