-- Outcome, correctness and odds-weighted points of every finished pick.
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
)
SELECT user_id, fixture_id, pick, outcome, correct, points FROM scored_points
