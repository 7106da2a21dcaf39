WITH players AS (
  SELECT id AS user_id, coalesce(risk_tier, 'balanced') AS risk_tier FROM profiles WHERE auto_predict_enabled
), done AS (
  SELECT *, CASE WHEN home_score > away_score THEN 'H' WHEN home_score < away_score THEN 'A' ELSE 'D' END AS outcome
  FROM fixtures WHERE status = 'FINISHED'
), worth AS (
  SELECT id, kickoff_utc, o.pick,
    CASE WHEN home_score IS NULL OR away_score IS NULL OR o.pick <> outcome THEN 0
      WHEN o.price IS NULL THEN CASE o.pick WHEN 'D' THEN 6 ELSE 5 END
      ELSE least(10, greatest(4, round(2 * o.price))) END::BIGINT AS points,
    o.pick = outcome AS correct
  FROM done, LATERAL (VALUES ('H', home_odds), ('D', draw_odds), ('A', away_odds)) o(pick, price)
), replayed AS (
  SELECT id, kickoff_utc, 1 / home_odds::DOUBLE AS h, 1 / draw_odds::DOUBLE AS d, 1 / away_odds::DOUBLE AS a FROM done
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_odds > 0 AND draw_odds > 0 AND away_odds > 0
), ranked AS (
  SELECT r.id, o.pick, o.p / (h + d + a) AS p, row_number() OVER (PARTITION BY r.id ORDER BY o.p / (h + d + a) DESC, o.place) AS place
  FROM replayed r, LATERAL (VALUES (1, 'H', h), (2, 'D', d), (3, 'A', a)) o(place, pick, p)
), odds AS (
  SELECT r.id, r.kickoff_utc, f.pick AS favorite, s.pick AS runner_up, s.p AS p_run, f.p - s.p AS gap
  FROM replayed r JOIN ranked f ON f.id = r.id AND f.place = 1 JOIN ranked s ON s.id = r.id AND s.place = 2
), earned AS (
  SELECT p.user_id, w.kickoff_utc, w.points FROM predictions p
  JOIN worth w ON w.id = p.fixture_id AND w.pick = p.pick JOIN profiles u ON u.id = p.user_id
), standing AS (
  SELECT t.kickoff_utc, e.user_id, sum(e.points) AS points
  FROM (SELECT DISTINCT kickoff_utc FROM replayed) t JOIN earned e ON e.kickoff_utc < t.kickoff_utc - INTERVAL 24 HOUR
  GROUP BY ALL
), leader AS (
  SELECT kickoff_utc, max(points) AS points FROM standing GROUP BY ALL
), asked AS (
  SELECT p.user_id, o.*, coalesce(l.points, 0) - coalesce(s.points, 0) AS behind,
    CASE p.risk_tier WHEN 'conservative' THEN 0 WHEN 'balanced' THEN 1 WHEN 'aggressive' THEN 2 END AS weight
  FROM players p CROSS JOIN odds o LEFT JOIN leader l USING (kickoff_utc)
  LEFT JOIN standing s ON s.user_id = p.user_id AND s.kickoff_utc = o.kickoff_utc
), coin AS (
  SELECT *, weight + CASE WHEN behind <= 5 THEN 0 WHEN behind <= 20 THEN 1 ELSE 2 END AS aggro,
    p_run >= 0.22 AND gap <= 0.30 AS plausible,
    list_reduce(list_prepend(0::BIGINT, list_transform(string_split(user_id || ':' || id, ''), lambda c: ord(c)::BIGINT)),
      lambda x, y: (31 * x + y) % 4294967296) < 2147483648 AS low
  FROM asked
), policy AS (
  SELECT user_id, id, CASE WHEN aggro >= 3 AND plausible OR aggro = 2 AND plausible AND gap <= 0.12 AND low THEN runner_up ELSE favorite END AS pick
  FROM coin
), policy_sums AS (
  SELECT user_id, count_if(correct) AS correct, sum(points) AS points FROM policy JOIN worth USING (id, pick) GROUP BY ALL
), own_sums AS (
  SELECT p.user_id, count(*) AS picks, count_if(p.pick = w.pick AND w.correct) AS correct, sum(CASE WHEN p.pick = w.pick THEN w.points END) AS points
  FROM predictions p JOIN replayed r ON r.id = p.fixture_id JOIN worth w ON w.id = r.id AND w.pick = p.pick GROUP BY ALL
)
SELECT user_id, risk_tier, (SELECT count(*) FROM replayed) AS fixtures,
  coalesce(g.correct, 0)::BIGINT AS policy_correct, coalesce(g.points, 0)::BIGINT AS policy_points,
  coalesce(o.picks, 0)::BIGINT AS own_picks, coalesce(o.correct, 0)::BIGINT AS own_correct, coalesce(o.points, 0)::BIGINT AS own_points
FROM players LEFT JOIN policy_sums g USING (user_id) LEFT JOIN own_sums o USING (user_id)
