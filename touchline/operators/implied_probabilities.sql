-- Implied probabilities, favourite, runner-up and gap per priced fixture.
WITH probs AS (
    SELECT id AS fixture_id,
           CASE WHEN h > 0 AND d > 0 AND a > 0 THEN (1 / h) / ((1 / h) + (1 / d) + (1 / a)) END AS p_home,
           CASE WHEN h > 0 AND d > 0 AND a > 0 THEN (1 / d) / ((1 / h) + (1 / d) + (1 / a)) END AS p_draw,
           CASE WHEN h > 0 AND d > 0 AND a > 0 THEN (1 / a) / ((1 / h) + (1 / d) + (1 / a)) END AS p_away
    FROM (SELECT id, CAST(home_odds AS DOUBLE) AS h, CAST(draw_odds AS DOUBLE) AS d, CAST(away_odds AS DOUBLE) AS a
          FROM fixtures WHERE home_odds IS NOT NULL AND draw_odds IS NOT NULL AND away_odds IS NOT NULL)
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
)
SELECT fixture_id, p_home, p_draw, p_away, favorite, runner_up, gap FROM implied
