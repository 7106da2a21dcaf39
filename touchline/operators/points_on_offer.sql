-- Points a correct pick would earn per fixture and outcome.
WITH o AS (
    SELECT id AS fixture_id, 'H' AS outcome, home_odds AS fin, preview_home_odds AS pre, 5 AS flat FROM fixtures
    UNION ALL
    SELECT id, 'D', draw_odds, preview_draw_odds, 6 FROM fixtures
    UNION ALL
    SELECT id, 'A', away_odds, preview_away_odds, 5 FROM fixtures
)
SELECT fixture_id, outcome,
       CAST(CASE WHEN fin IS NOT NULL THEN least(greatest(round(fin * 2, 0), 4), 10)
                 WHEN pre IS NOT NULL THEN least(greatest(round(pre * 2, 0), 4), 10)
                 ELSE flat END AS INTEGER) AS points,
       CASE WHEN fin IS NOT NULL THEN 'final' WHEN pre IS NOT NULL THEN 'preview' ELSE 'flat' END AS basis,
       fin IS NULL AS estimate
FROM o
