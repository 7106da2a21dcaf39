-- The profiles table after registering valid new signups.
WITH meta AS (
    SELECT id, email, created_at, raw_user_meta_data AS m,
           CASE WHEN json_valid(raw_user_meta_data) AND json_type(raw_user_meta_data) = 'OBJECT'
                THEN raw_user_meta_data END AS j
    FROM signups
), fields AS (
    SELECT id, email, created_at,
           CASE json_type(j, '$.phone') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(j, '$.phone')
                ELSE CAST(json_extract(j, '$.phone') AS VARCHAR) END AS phone_text,
           CASE json_type(j, '$.age') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(j, '$.age')
                ELSE CAST(json_extract(j, '$.age') AS VARCHAR) END AS age_text,
           CASE json_type(j, '$.full_name') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(j, '$.full_name')
                ELSE CAST(json_extract(j, '$.full_name') AS VARCHAR) END AS name_text
    FROM meta
), parsed AS (
    SELECT id, email, created_at, coalesce(trim(phone_text, ' '), '') AS phone, age_text,
           CASE WHEN regexp_full_match(age_text, '[ \t\n\r\f\x0B]*[+-]?[0-9]+[ \t\n\r\f\x0B]*')
                THEN TRY_CAST(trim(age_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS age,
           coalesce(nullif(trim(name_text, ' '), ''), split_part(email, '@', 1), 'Player') AS name
    FROM fields
), checked AS (
    SELECT *,
           CASE WHEN NOT regexp_full_match(phone, '[6-9][0-9]{9}') THEN 'phone'
                WHEN age_text IS NOT NULL AND age IS NULL THEN 'age_not_integer'
                WHEN age IS NULL OR age < 18 OR age >= 120 THEN 'age_range' END AS reason
    FROM parsed
), fresh AS (
    SELECT * FROM checked c WHERE reason IS NULL AND c.id NOT IN (SELECT id FROM profiles)
), firsts AS (
    SELECT * FROM fresh QUALIFY row_number() OVER (PARTITION BY phone ORDER BY created_at, id) = 1
)
SELECT id, full_name, phone, age_at_signup, created_at AT TIME ZONE 'UTC' AS created_at, auto_predict_enabled, risk_tier
FROM profiles
UNION ALL
SELECT id, name, phone, age, created_at AT TIME ZONE 'UTC', FALSE, NULL
FROM firsts WHERE phone NOT IN (SELECT phone FROM profiles)
