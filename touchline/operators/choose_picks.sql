-- The automatic pick and audit values for every missing pair.
WITH scored AS (
    SELECT p.user_id, p.fixture_id, p.pick,
           CASE WHEN f.home_score > f.away_score THEN 'H'
                WHEN f.home_score < f.away_score THEN 'A' ELSE 'D' END AS outcome,
           f.home_score, f.away_score,
           CASE p.pick WHEN 'H' THEN f.home_odds WHEN 'D' THEN f.draw_odds WHEN 'A' THEN f.away_odds END AS price
    FROM predictions p JOIN fixtures f ON f.id = p.fixture_id
    WHERE f.status = 'FINISHED'
), scored_points AS (
    SELECT user_id, fixture_id, pick, outcome, pick = outcome AS correct,
           CAST(CASE WHEN pick IS NULL OR home_score IS NULL OR away_score IS NULL OR pick <> outcome THEN 0
                     WHEN price IS NOT NULL THEN least(greatest(round(price * 2, 0), 4), 10)
                     WHEN pick = 'D' THEN 6 ELSE 5 END AS INTEGER) AS points
    FROM scored
), per_user AS (
    SELECT user_id, sum(points) AS points, count(*) FILTER (WHERE correct) AS correct_picks,
           count(*) FILTER (WHERE correct AND pick = 'D') AS correct_draws, count(*) AS matches_predicted
    FROM scored_points GROUP BY user_id
), done AS (
    SELECT count(*) AS matches_completed FROM fixtures WHERE status = 'FINISHED'
), board AS (
    SELECT pr.id AS user_id, pr.full_name, pr.created_at,
           CAST(coalesce(u.points, 0) AS BIGINT) AS points,
           CAST(coalesce(u.correct_picks, 0) AS BIGINT) AS correct_picks,
           CAST(coalesce(u.correct_draws, 0) AS BIGINT) AS correct_draws,
           CAST(coalesce(u.matches_predicted, 0) AS BIGINT) AS matches_predicted,
           CAST(done.matches_completed AS BIGINT) AS matches_completed
    FROM profiles pr LEFT JOIN per_user u ON u.user_id = pr.id CROSS JOIN done
), board_full AS (
    SELECT *,
           CASE WHEN matches_completed = 0 THEN 100.0
                ELSE CAST((2000 * matches_predicted + matches_completed) // (2 * matches_completed) AS DOUBLE) / 10
           END AS participation_pct,
           matches_completed = 0 OR 4 * matches_predicted >= 3 * matches_completed AS eligible,
           CAST(rank() OVER (ORDER BY points DESC) AS BIGINT) AS rank
    FROM board
), opted AS (
    SELECT id, coalesce(risk_tier, 'balanced') AS risk_tier FROM profiles WHERE auto_predict_enabled
), leader AS (
    SELECT greatest(coalesce(max(points), 0), 0) AS top FROM board_full
), pressure AS (
    SELECT o.id, b.points, greatest(l.top - b.points, 0) AS gap,
           CASE WHEN b.user_id IS NULL OR b.rank = 1 OR greatest(l.top - b.points, 0) <= 5 THEN 0
                WHEN greatest(l.top - b.points, 0) <= 20 THEN 1 ELSE 2 END AS pressure
    FROM opted o LEFT JOIN board_full b ON b.user_id = o.id CROSS JOIN leader l
), pickable AS (
    SELECT id, home_odds, draw_odds, away_odds FROM fixtures
    WHERE status IN ('SCHEDULED', 'TIMED') AND kickoff_utc - INTERVAL 2 HOUR > TIMESTAMPTZ '2025-01-18 15:40:00+00' AND home_odds IS NOT NULL AND draw_odds IS NOT NULL AND away_odds IS NOT NULL
), probs AS (
    SELECT id AS fixture_id,
           CASE WHEN h > 0 AND d > 0 AND a > 0 THEN (1 / h) / ((1 / h) + (1 / d) + (1 / a)) END AS p_home,
           CASE WHEN h > 0 AND d > 0 AND a > 0 THEN (1 / d) / ((1 / h) + (1 / d) + (1 / a)) END AS p_draw,
           CASE WHEN h > 0 AND d > 0 AND a > 0 THEN (1 / a) / ((1 / h) + (1 / d) + (1 / a)) END AS p_away
    FROM (SELECT id, CAST(home_odds AS DOUBLE) AS h, CAST(draw_odds AS DOUBLE) AS d, CAST(away_odds AS DOUBLE) AS a
          FROM pickable WHERE home_odds IS NOT NULL AND draw_odds IS NOT NULL AND away_odds IS NOT NULL)
), ordered AS (
    SELECT *,
           CASE WHEN p_home IS NULL THEN NULL
                WHEN p_home >= p_draw AND p_home >= p_away THEN 'H'
                WHEN p_draw >= p_away THEN 'D' ELSE 'A' END AS favorite
    FROM probs
), ranked AS (
    SELECT *,
           CASE favorite WHEN 'H' THEN CASE WHEN p_draw >= p_away THEN 'D' ELSE 'A' END
                         WHEN 'D' THEN CASE WHEN p_home >= p_away THEN 'H' ELSE 'A' END
                         WHEN 'A' THEN CASE WHEN p_home >= p_draw THEN 'H' ELSE 'D' END END AS runner_up
    FROM ordered
), implied AS (
    SELECT *,
           CASE favorite WHEN 'H' THEN p_home WHEN 'D' THEN p_draw WHEN 'A' THEN p_away END
         - CASE runner_up WHEN 'H' THEN p_home WHEN 'D' THEN p_draw WHEN 'A' THEN p_away END AS gap
    FROM ranked
), missing AS (
    SELECT o.id AS user_id, f.id AS fixture_id FROM opted o CROSS JOIN pickable f
    WHERE NOT EXISTS (SELECT 1 FROM predictions p WHERE p.user_id = o.id AND p.fixture_id = f.id)
), decided AS (
    SELECT m.user_id, m.fixture_id, i.favorite, i.runner_up, i.gap, i.p_home, i.p_draw, i.p_away,
           o.risk_tier, CAST(pr.pressure AS INTEGER) AS pressure,
           CAST(CASE o.risk_tier WHEN 'conservative' THEN 0 WHEN 'balanced' THEN 1 WHEN 'aggressive' THEN 2 END
                + pr.pressure AS INTEGER) AS aggro,
           CASE i.runner_up WHEN 'H' THEN i.p_home WHEN 'D' THEN i.p_draw ELSE i.p_away END AS p_run,
           list_reduce(list_transform(str_split(m.user_id || ':' || CAST(m.fixture_id AS VARCHAR), ''),
                                      lambda c: CAST(ord(c) AS BIGINT)),
                       lambda h, c: (h * 31 + c) % 4294967296, CAST(0 AS BIGINT)) AS coin
    FROM missing m JOIN implied i ON i.fixture_id = m.fixture_id AND i.p_home IS NOT NULL
    JOIN opted o ON o.id = m.user_id JOIN pressure pr ON pr.id = m.user_id
), chosen AS (
    SELECT *,
           CASE WHEN aggro >= 3 AND p_run >= 0.22 AND gap <= 0.30 THEN runner_up
                WHEN aggro = 2 AND p_run >= 0.22 AND gap <= 0.30 AND gap <= 0.12
                     THEN CASE WHEN coin < 2147483648 THEN runner_up ELSE favorite END
                ELSE favorite END AS pick
    FROM decided
)
SELECT user_id, fixture_id, pick, favorite, risk_tier, pressure, aggro, p_home, p_draw, p_away FROM chosen
