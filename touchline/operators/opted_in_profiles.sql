-- Players opted into automatic picks, with their effective risk tier.
WITH opted AS (
    SELECT id, coalesce(risk_tier, 'balanced') AS risk_tier FROM profiles WHERE auto_predict_enabled
) SELECT id, risk_tier FROM opted
