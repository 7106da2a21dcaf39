-- Gap to the leader and pressure level per opted-in player.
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
)
SELECT id, points, CAST(gap AS BIGINT) AS gap, CAST(pressure AS INTEGER) AS pressure FROM pressure
