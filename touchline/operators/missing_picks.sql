-- Opted-in player and auto-pickable fixture pairs with no pick.
WITH opted AS (
    SELECT id, coalesce(risk_tier, 'balanced') AS risk_tier FROM profiles WHERE auto_predict_enabled
), pickable AS (
    SELECT id, home_odds, draw_odds, away_odds FROM fixtures
    WHERE status IN ('SCHEDULED', 'TIMED') AND kickoff_utc - INTERVAL 2 HOUR > TIMESTAMPTZ '2025-01-18 15:40:00+00' AND home_odds IS NOT NULL AND draw_odds IS NOT NULL AND away_odds IS NOT NULL
), missing AS (
    SELECT o.id AS user_id, f.id AS fixture_id FROM opted o CROSS JOIN pickable f
    WHERE NOT EXISTS (SELECT 1 FROM predictions p WHERE p.user_id = o.id AND p.fixture_id = f.id)
)
SELECT user_id, fixture_id FROM missing
