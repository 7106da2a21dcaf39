WITH RECURSIVE typed AS (
  SELECT id, lower(trim(email)) AS email,
    regexp_replace(CASE WHEN json_valid(raw_user_meta_data) THEN raw_user_meta_data::JSON ->> '$.phone' END, '[^0-9]', '', 'g') AS digits
  FROM signups
), contacts AS (
  SELECT id, 'email ' || email AS contact FROM typed WHERE email <> ''
  UNION
  SELECT id, 'phone ' || right(digits, 10) FROM typed WHERE length(digits) = 10 OR length(digits) = 12 AND starts_with(digits, '91')
), links AS (
  SELECT DISTINCT a.id, b.id AS other FROM contacts a JOIN contacts b USING (contact) WHERE a.id <> b.id
), reached AS (
  SELECT id, other FROM links
  UNION
  SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
), groups AS (
  SELECT id, least(id, min(other)) AS group_id FROM reached GROUP BY id
)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS accounts, id IN (SELECT id FROM profiles) AS registered FROM groups
