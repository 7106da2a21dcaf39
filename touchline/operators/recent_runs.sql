-- The ten newest runs of the fixture sync job.
SELECT runid, jobname, status, return_message, start_time AT TIME ZONE 'UTC' AS start_time
FROM job_runs WHERE jobname = 'fixture-sync'
ORDER BY start_time DESC, runid DESC LIMIT 10
