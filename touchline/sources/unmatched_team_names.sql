-- Odds-feed spellings whose canonical name is no club of the fixture store.
WITH src AS (
    SELECT DISTINCT ON (payload_id) * FROM feed_payloads WHERE feed = 'odds' AND ok ORDER BY payload_id
), events AS (
    SELECT fetched_at, unnest(CAST(CAST(body AS JSON) AS JSON[])) AS e FROM src
), names AS (
    SELECT fetched_at, e->>'$.home_team' AS raw_name FROM events
    UNION ALL
    SELECT fetched_at, e->>'$.away_team' FROM events
), seen AS (
    SELECT raw_name, count(*) AS events, max(fetched_at) AS last_seen FROM names
    WHERE raw_name IS NOT NULL GROUP BY raw_name
), clubs AS (
    SELECT home_team AS team FROM fixtures UNION SELECT away_team FROM fixtures
)
SELECT s.raw_name, coalesce(a.team, s.raw_name) AS team, s.events, s.last_seen AT TIME ZONE 'UTC' AS last_seen
FROM seen s LEFT JOIN team_aliases a ON a.alias = s.raw_name
WHERE coalesce(a.team, s.raw_name) NOT IN (SELECT team FROM clubs)
