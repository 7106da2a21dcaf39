-- Rows breaking each declared constraint.
SELECT 'profiles' AS table_name, 'id_unique' AS rule,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM profiles GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'profiles', 'phone_format',
       (SELECT count(*) FROM profiles WHERE phone IS NULL OR NOT regexp_full_match(phone, '[6-9][0-9]{9}'))
UNION ALL SELECT 'profiles', 'phone_unique',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM profiles GROUP BY phone HAVING count(*) > 1))
UNION ALL SELECT 'profiles', 'age_range',
       (SELECT count(*) FROM profiles WHERE age_at_signup IS NULL OR age_at_signup < 18 OR age_at_signup >= 120)
UNION ALL SELECT 'profiles', 'tier_known',
       (SELECT count(*) FROM profiles WHERE risk_tier IS NOT NULL AND risk_tier NOT IN ('conservative', 'balanced', 'aggressive'))
UNION ALL SELECT 'profiles', 'user_exists',
       (SELECT count(*) FROM profiles WHERE id NOT IN (SELECT id FROM signups))
UNION ALL SELECT 'fixtures', 'id_unique',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM fixtures GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'predictions', 'key_unique',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM predictions GROUP BY user_id, fixture_id HAVING count(*) > 1))
UNION ALL SELECT 'predictions', 'pick_known',
       (SELECT count(*) FROM predictions WHERE pick IS NULL OR pick NOT IN ('H', 'D', 'A'))
UNION ALL SELECT 'predictions', 'source_known',
       (SELECT count(*) FROM predictions WHERE source IS NULL OR source NOT IN ('manual', 'auto'))
UNION ALL SELECT 'predictions', 'user_exists',
       (SELECT count(*) FROM predictions WHERE user_id NOT IN (SELECT id FROM signups))
UNION ALL SELECT 'predictions', 'fixture_exists',
       (SELECT count(*) FROM predictions WHERE fixture_id NOT IN (SELECT id FROM fixtures))
UNION ALL SELECT 'reminder_log', 'key_unique',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM reminder_log GROUP BY user_id, matchday HAVING count(*) > 1))
UNION ALL SELECT 'reminder_log', 'user_exists',
       (SELECT count(*) FROM reminder_log WHERE user_id NOT IN (SELECT id FROM signups))
