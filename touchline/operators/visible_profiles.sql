-- The profile row visible to the longest-registered player.
SELECT id, full_name, phone, age_at_signup, created_at AT TIME ZONE 'UTC' AS created_at, auto_predict_enabled, risk_tier
FROM profiles ORDER BY created_at, id LIMIT 1
