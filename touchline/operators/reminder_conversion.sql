WITH later AS (
  SELECT l.matchday, l.user_id, count(*) AS picks, min(epoch_us(p.updated_at) - epoch_us(l.sent_at)) AS micros
  FROM reminder_log l JOIN predictions p ON p.user_id = l.user_id AND p.updated_at > l.sent_at AND p.source = 'manual'
  JOIN fixtures f ON f.id = p.fixture_id AND f.matchday = l.matchday
  GROUP BY ALL
), returned AS (
  SELECT matchday, count(*) AS returned, sum(picks)::BIGINT AS picks, median(micros) / 3600000000 AS median_hours FROM later GROUP BY ALL
)
SELECT matchday, count(*) AS reminded, coalesce(any_value(returned), 0) AS returned, coalesce(any_value(picks), 0) AS picks,
  any_value(median_hours) AS median_hours
FROM reminder_log LEFT JOIN returned USING (matchday) GROUP BY matchday
