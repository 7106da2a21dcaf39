-- Every fixture's history of kickoff, status and score, from all ok match payloads.
WITH payloads AS (
    SELECT DISTINCT payload_id, fetched_at, body FROM feed_payloads WHERE feed = 'matches' AND ok
), lists AS (
    SELECT payload_id, fetched_at, CAST(json_extract(body, '$.matches') AS JSON[]) AS l FROM payloads
), elements AS (
    SELECT payload_id, fetched_at, unnest(l) AS j, generate_subscripts(l, 1) AS pos FROM lists
), told AS (
    SELECT payload_id, fetched_at, TRY_CAST(j->>'$.id' AS BIGINT) AS id,
           TRY_CAST(j->>'$.utcDate' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS kickoff_utc, j->>'$.status' AS status,
           TRY_CAST(j->>'$.score.fullTime.home' AS INTEGER) AS home_score,
           TRY_CAST(j->>'$.score.fullTime.away' AS INTEGER) AS away_score
    FROM elements
    WHERE TRY_CAST(j->>'$.id' AS BIGINT) <> 0 AND j->>'$.utcDate' <> ''
    QUALIFY row_number() OVER (PARTITION BY payload_id, TRY_CAST(j->>'$.id' AS BIGINT) ORDER BY pos DESC) = 1
), compared AS (
    SELECT *, lag(payload_id) OVER w AS previous, lag(kickoff_utc) OVER w AS old_kickoff, lag(status) OVER w AS old_status,
           lag(home_score) OVER w AS old_home, lag(away_score) OVER w AS old_away
    FROM told WINDOW w AS (PARTITION BY id ORDER BY fetched_at, payload_id)
)
SELECT id AS fixture_id, payload_id, fetched_at AT TIME ZONE 'UTC' AS valid_from,
       lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, payload_id) AT TIME ZONE 'UTC' AS valid_to,
       kickoff_utc, status, home_score, away_score,
       coalesce(status = 'FINISHED' AND old_status = 'FINISHED', false)
         AND (home_score IS DISTINCT FROM old_home OR away_score IS DISTINCT FROM old_away) AS corrected
FROM compared
WHERE previous IS NULL OR kickoff_utc IS DISTINCT FROM old_kickoff OR status IS DISTINCT FROM old_status
   OR home_score IS DISTINCT FROM old_home OR away_score IS DISTINCT FROM old_away
