-- The reminder log with successful deliveries added.
SELECT user_id, matchday, sent_at AT TIME ZONE 'UTC' AS sent_at FROM reminder_log
UNION ALL
SELECT r.user_id, r.matchday, min(r.sent_at) AT TIME ZONE 'UTC'
FROM reminder_receipts r
WHERE r.ok AND NOT EXISTS (SELECT 1 FROM reminder_log l WHERE l.user_id = r.user_id AND l.matchday = r.matchday)
GROUP BY r.user_id, r.matchday
