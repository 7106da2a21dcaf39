-- The next pre-match kickoff after as_of and the whole days, hours and minutes left.
WITH n AS (
    SELECT id, kickoff_utc, (epoch_us(kickoff_utc) - epoch_us(TIMESTAMPTZ '2025-01-18 15:40:00+00')) // 1000000 AS s
    FROM fixtures
    WHERE status IN ('SCHEDULED', 'TIMED') AND kickoff_utc > TIMESTAMPTZ '2025-01-18 15:40:00+00'
    ORDER BY kickoff_utc, id LIMIT 1
)
SELECT id, kickoff_utc AT TIME ZONE 'UTC' AS kickoff_utc, CAST(s // 86400 AS INTEGER) AS days,
       CAST((s // 3600) % 24 AS INTEGER) AS hours, CAST((s // 60) % 60 AS INTEGER) AS minutes
FROM n
