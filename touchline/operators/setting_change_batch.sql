-- The profiles table after applying valid settings changes.
WITH req AS (
    SELECT seq, CASE WHEN json_valid(body) THEN body END AS j FROM setting_requests
), vals AS (
    SELECT seq, j,
           CASE WHEN j IS NULL THEN NULL WHEN json_type(j, '$.id') IS NULL THEN ''
                WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id_text,
           CASE WHEN json_type(j, '$.risk_tier') = 'VARCHAR' THEN json_extract_string(j, '$.risk_tier') END AS tier,
           CASE WHEN json_type(j, '$.enabled') IS NULL OR json_type(j, '$.enabled') = 'NULL' THEN TRUE
                WHEN json_type(j, '$.enabled') = 'BOOLEAN' THEN CAST(json_extract(j, '$.enabled') AS BOOLEAN) END AS enabled
    FROM req
), judged AS (
    SELECT seq, id_text, tier, enabled,
           CASE WHEN j IS NULL THEN 'invalid_json'
                WHEN id_text IS NULL OR NOT regexp_full_match(id_text, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'bad_id'
                WHEN tier IS NULL OR tier NOT IN ('conservative', 'balanced', 'aggressive') THEN 'bad_tier'
                WHEN enabled IS NULL THEN 'bad_enabled' END AS reason
    FROM vals
), latest AS (
    SELECT lower(id_text) AS id, tier, enabled FROM judged WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY lower(id_text) ORDER BY seq DESC) = 1
)
SELECT p.id, p.full_name, p.phone, p.age_at_signup, p.created_at AT TIME ZONE 'UTC' AS created_at,
       CASE WHEN l.id IS NOT NULL THEN l.enabled ELSE p.auto_predict_enabled END AS auto_predict_enabled,
       CASE WHEN l.id IS NOT NULL THEN l.tier ELSE p.risk_tier END AS risk_tier
FROM profiles p LEFT JOIN latest l ON l.id = p.id
