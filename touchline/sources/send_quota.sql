-- Remaining send quota per mail-account response.
WITH mail AS (
    SELECT DISTINCT ON (payload_id) payload_id, fetched_at, ok, body FROM feed_payloads WHERE feed = 'mail_account'
    ORDER BY payload_id
), plans AS (
    SELECT payload_id, fetched_at, ok, json_valid(body) AS is_json,
           CASE WHEN json_valid(body) AND json_type(body, '$.plan') = 'ARRAY'
                THEN list_filter(CAST(json_extract(body, '$.plan') AS JSON[]),
                                 lambda e: json_type(e, '$.creditsType') = 'VARCHAR'
                                           AND json_extract_string(e, '$.creditsType') = 'sendLimit')
                ELSE [] END AS limits
    FROM mail
), quotas AS (
    SELECT payload_id, fetched_at,
           CAST(CASE WHEN NOT ok OR NOT is_json THEN NULL
                     WHEN len(limits) = 0 THEN 100000
                     WHEN json_type(limits[1], '$.credits') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                          THEN CAST(json_extract(limits[1], '$.credits') AS DOUBLE) END AS INTEGER) AS quota
    FROM plans
)
SELECT payload_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, quota, coalesce(quota > 0, FALSE) AS can_send FROM quotas
