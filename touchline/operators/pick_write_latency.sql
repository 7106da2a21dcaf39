-- How long pick writes take to arrive, and how many arrive after the lock, per fixture.
WITH writes AS (
    SELECT DISTINCT a.seq, a.fixture_id, a.received_at, a.submitted_at, f.kickoff_utc - INTERVAL 2 HOUR AS lock,
           (epoch_us(a.received_at) - epoch_us(a.submitted_at)) / 1000000.0 AS seconds
    FROM pick_attempts a LEFT JOIN fixtures f ON f.id = a.fixture_id
)
SELECT fixture_id, count(*) AS writes,
       quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.99) AS p99_seconds,
       max(seconds) AS max_seconds,
       CASE WHEN max(lock) IS NOT NULL THEN count(*) FILTER (received_at >= lock) END AS after_lock,
       CASE WHEN max(lock) IS NOT NULL THEN count(*) FILTER (received_at >= lock AND submitted_at < lock) END AS in_time,
       max((epoch_us(received_at) - epoch_us(lock)) / 1000000.0)
           FILTER (received_at >= lock AND submitted_at < lock) AS window_seconds
FROM writes GROUP BY fixture_id
