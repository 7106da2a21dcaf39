-- The picks table with declared types and defaults.
SELECT user_id, fixture_id, pick, updated_at AT TIME ZONE 'UTC' AS updated_at,
       coalesce(source, 'manual') AS source, auto_reasoning
FROM predictions
