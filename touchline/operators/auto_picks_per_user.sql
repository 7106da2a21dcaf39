-- Automatic picks per player.
SELECT user_id, count(*) AS auto_picks FROM predictions WHERE source = 'auto' GROUP BY user_id
