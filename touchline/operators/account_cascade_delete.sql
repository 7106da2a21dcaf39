-- Rows kept and removed per table when deleted accounts are cascaded.
WITH gone AS (
    SELECT user_id FROM predictions UNION SELECT user_id FROM reminder_log
    EXCEPT SELECT id FROM signups
)
SELECT 'profiles' AS table_name, count(*) FILTER (WHERE id NOT IN (SELECT user_id FROM gone)) AS kept,
       count(*) FILTER (WHERE id IN (SELECT user_id FROM gone)) AS removed FROM profiles
UNION ALL
SELECT 'predictions', count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM gone)),
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM gone)) FROM predictions
UNION ALL
SELECT 'reminder_log', count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM gone)),
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM gone)) FROM reminder_log
