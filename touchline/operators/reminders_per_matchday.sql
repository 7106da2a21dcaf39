-- Reminders logged per matchday.
SELECT matchday, count(*) AS reminders FROM reminder_log GROUP BY matchday
