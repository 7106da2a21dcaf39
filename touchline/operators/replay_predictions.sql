-- The winning accepted write per player and fixture, judged at submission time.
WITH attempts AS (
    SELECT DISTINCT ON (seq) * FROM pick_attempts ORDER BY seq
), versions AS (
    SELECT DISTINCT ON (id, valid_from) * FROM fixture_versions ORDER BY id, valid_from
), judged AS (
    SELECT a.seq, lower(a.user_id) AS user_id, a.fixture_id, a.pick, a.submitted_at,
           CASE WHEN a.actor_id IS NULL OR lower(a.actor_id) <> lower(a.user_id) THEN 'not_owner'
                WHEN v.id IS NULL OR v.status NOT IN ('SCHEDULED', 'TIMED')
                     OR NOT (v.kickoff_utc - INTERVAL 2 HOUR > a.submitted_at) THEN 'closed'
                WHEN a.pick IS NULL OR a.pick NOT IN ('H', 'D', 'A') THEN 'bad_pick' END AS reason
    FROM attempts a ASOF LEFT JOIN versions v ON v.id = a.fixture_id AND v.valid_from <= a.submitted_at
), winners AS (
    SELECT user_id, fixture_id, pick, submitted_at, seq FROM judged WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, fixture_id ORDER BY submitted_at DESC, seq DESC) = 1
)
SELECT user_id, fixture_id, pick, submitted_at AT TIME ZONE 'UTC' AS submitted_at, seq FROM winners
