-- For each phone typed at signup, whether a player already holds it.
WITH typed AS (
    SELECT DISTINCT CASE json_type(raw_user_meta_data, '$.phone') WHEN 'VARCHAR'
                         THEN json_extract_string(raw_user_meta_data, '$.phone')
                         WHEN 'NULL' THEN NULL
                         ELSE CAST(json_extract(raw_user_meta_data, '$.phone') AS VARCHAR) END AS phone
    FROM signups WHERE json_valid(raw_user_meta_data)
)
SELECT phone, phone IN (SELECT phone FROM profiles) AS taken FROM typed WHERE phone IS NOT NULL
