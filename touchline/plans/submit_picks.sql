-- The picks table after merging accepted writes, last received winning.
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
), winners AS (
    SELECT user_id, fixture_id, pick, received_at FROM gated WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, fixture_id ORDER BY received_at DESC, seq DESC) = 1
)
SELECT coalesce(p.user_id, w.user_id) AS user_id, coalesce(p.fixture_id, w.fixture_id) AS fixture_id,
       CASE WHEN w.user_id IS NOT NULL THEN w.pick ELSE p.pick END AS pick,
       CASE WHEN w.user_id IS NOT NULL THEN w.received_at ELSE p.updated_at END AT TIME ZONE 'UTC' AS updated_at,
       CASE WHEN w.user_id IS NOT NULL THEN 'manual' ELSE p.source END AS source,
       CASE WHEN w.user_id IS NOT NULL THEN NULL ELSE p.auto_reasoning END AS auto_reasoning
FROM predictions p FULL OUTER JOIN winners w ON w.user_id = p.user_id AND w.fixture_id = p.fixture_id
