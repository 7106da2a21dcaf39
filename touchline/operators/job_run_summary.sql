-- Health of every named scheduler job from the run log.
WITH r AS (
    SELECT jobname, runid, status, return_message, start_time,
           epoch_us(start_time) - lag(epoch_us(start_time)) OVER (PARTITION BY jobname ORDER BY start_time, runid) AS gap
    FROM job_runs WHERE jobname IS NOT NULL
), per_job AS (
    SELECT jobname, count(*) AS runs, count(*) FILTER (WHERE status = 'failed') AS failed,
           max(start_time) AS last_start, max(start_time) FILTER (WHERE status = 'succeeded') AS last_success,
           arg_max(return_message, (epoch_us(start_time), runid)) FILTER (WHERE status = 'failed') AS last_failure_message,
           max(gap) // 1000000 AS max_gap_seconds
    FROM r GROUP BY jobname
)
SELECT jobname, runs, failed, last_start AT TIME ZONE 'UTC' AS last_start, last_success AT TIME ZONE 'UTC' AS last_success,
       last_failure_message, CAST(max_gap_seconds AS BIGINT) AS max_gap_seconds,
       CASE jobname WHEN 'fixture-sync' THEN (epoch_us(TIMESTAMPTZ '2025-01-18 15:40:00+00') - epoch_us(last_start)) / 1e6 > 2 * 300
                    WHEN 'autopick-run' THEN (epoch_us(TIMESTAMPTZ '2025-01-18 15:40:00+00') - epoch_us(last_start)) / 1e6 > 2 * 10800
                    WHEN 'reminder-mail' THEN (epoch_us(TIMESTAMPTZ '2025-01-18 15:40:00+00') - epoch_us(last_start)) / 1e6 > 2 * 86400
       END AS overdue
FROM per_job
