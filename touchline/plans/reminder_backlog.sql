-- Players the current matchday still owes a reminder, against the newest send quota.
WITH target AS (
    SELECT min(matchday) AS md FROM fixtures WHERE status IN ('SCHEDULED', 'TIMED') AND matchday IS NOT NULL
), owed AS (
    SELECT count(*) AS owed FROM profiles p JOIN signups s ON s.id = p.id CROSS JOIN target t
    WHERE NOT p.auto_predict_enabled
      AND NOT EXISTS (SELECT 1 FROM predictions pr JOIN fixtures f ON f.id = pr.fixture_id
                      WHERE pr.user_id = p.id AND f.matchday = t.md)
      AND NOT EXISTS (SELECT 1 FROM reminder_log l WHERE l.user_id = p.id AND l.matchday = t.md)
), newest AS (
    SELECT * FROM feed_payloads WHERE feed = 'mail_account' ORDER BY fetched_at DESC, payload_id DESC LIMIT 1
), plans AS (
    SELECT ok, json_valid(body) AS is_json,
           CASE WHEN json_valid(body) AND json_type(body, '$.plan') = 'ARRAY'
                THEN list_filter(CAST(json_extract(body, '$.plan') AS JSON[]),
                                 lambda e: json_type(e, '$.creditsType') = 'VARCHAR'
                                           AND json_extract_string(e, '$.creditsType') = 'sendLimit')
                ELSE [] END AS limits
    FROM newest
), quota AS (
    SELECT coalesce(max(greatest(coalesce(CAST(CASE WHEN NOT ok OR NOT is_json THEN NULL
                     WHEN len(limits) = 0 THEN 100000
                     WHEN json_type(limits[1], '$.credits') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                          THEN CAST(json_extract(limits[1], '$.credits') AS DOUBLE) END AS INTEGER), 0), 0)), 0) AS quota
    FROM plans
)
SELECT t.md AS matchday, o.owed, CAST(q.quota AS BIGINT) AS quota, least(o.owed, q.quota) AS sendable,
       o.owed - least(o.owed, q.quota) AS waiting,
       CASE WHEN q.quota > 0 THEN CAST(ceil(o.owed / q.quota) AS BIGINT) END AS runs_to_drain
FROM target t CROSS JOIN owed o CROSS JOIN quota q
WHERE t.md IS NOT NULL
