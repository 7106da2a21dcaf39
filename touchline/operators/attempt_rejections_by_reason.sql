-- Refused pick writes per reason.
WITH attempts AS (
    SELECT DISTINCT ON (seq) * FROM pick_attempts ORDER BY seq
), open_ids AS (
    SELECT id FROM fixtures WHERE status IN ('SCHEDULED', 'TIMED') AND kickoff_utc - INTERVAL 2 HOUR > TIMESTAMPTZ '2025-01-18 15:40:00+00'
), gated AS (
    SELECT a.seq, lower(a.user_id) AS user_id, a.fixture_id, a.pick, a.received_at,
           CASE WHEN a.actor_id IS NULL OR lower(a.actor_id) <> lower(a.user_id) THEN 'not_owner'
                WHEN a.fixture_id NOT IN (SELECT id FROM open_ids) THEN 'closed'
                WHEN a.pick IS NULL OR a.pick NOT IN ('H', 'D', 'A') THEN 'bad_pick' END AS reason
    FROM attempts a
)
SELECT reason, count(*) AS attempts FROM gated WHERE reason IS NOT NULL GROUP BY reason
