WITH writes AS (
  SELECT DISTINCT seq, lower(actor_id) AS actor_id, fixture_id, lower(user_id) AS owner, submitted_at
  FROM pick_attempts WHERE actor_id IS NOT NULL
), spans AS (
  SELECT actor_id, submitted_at, count(*) OVER (
    PARTITION BY actor_id ORDER BY submitted_at RANGE BETWEEN CURRENT ROW AND INTERVAL 59999999 MICROSECOND FOLLOWING) AS n
  FROM writes
), best AS (
  SELECT actor_id, max(n) AS burst_writes FROM spans GROUP BY ALL
)
SELECT w.actor_id, count(DISTINCT w.seq) AS writes, count(DISTINCT w.fixture_id) AS fixtures, count(DISTINCT w.owner) AS owners,
  any_value(b.burst_writes) AS burst_writes,
  (SELECT min(s.submitted_at) FROM spans s WHERE s.actor_id = w.actor_id AND s.n = any_value(b.burst_writes)) AS burst_start
FROM writes w JOIN best b USING (actor_id) GROUP BY w.actor_id
