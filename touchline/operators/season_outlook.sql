-- What each player can still reach by the season's end, as of the store's snapshot time.
WITH season AS (
    SELECT *, status IN ('SCHEDULED', 'TIMED') AND kickoff_utc - INTERVAL 2 HOUR > TIMESTAMP '2025-01-18 15:40:00' AS open,
           home_odds IS NULL AND kickoff_utc > TIMESTAMP '2025-01-18 15:40:00' AS unfrozen
    FROM fixtures WHERE status IN ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'FINISHED')
), worth AS (
    SELECT id, o.pick, CASE WHEN unfrozen THEN 10 WHEN o.price IS NOT NULL THEN least(greatest(round(o.price * 2, 0), 4), 10)
                            WHEN o.pick = 'D' THEN 6 ELSE 5 END AS points
    FROM season, unnest([{'pick': 'H', 'price': home_odds}, {'pick': 'D', 'price': draw_odds}, {'pick': 'A', 'price': away_odds}]) t(o)
), best AS (
    SELECT id, max(points) AS points FROM worth GROUP BY id
), offer AS (
    SELECT count(*) AS fixtures, count(*) FILTER (open) AS open, coalesce(sum(best.points) FILTER (open), 0) AS points
    FROM season JOIN best USING (id)
), made AS (
    SELECT p.user_id, count(*) AS picks, count(*) FILTER (s.open) AS open_picks,
           sum(w.points) FILTER (s.status <> 'FINISHED' AND NOT s.open) AS pending,
           sum(w.points) FILTER (s.status = 'FINISHED' AND p.pick = CASE WHEN s.home_score > s.away_score THEN 'H'
               WHEN s.home_score < s.away_score THEN 'A' WHEN s.home_score = s.away_score THEN 'D' END) AS points
    FROM predictions p JOIN season s ON s.id = p.fixture_id LEFT JOIN worth w ON w.id = p.fixture_id AND w.pick = p.pick
    GROUP BY p.user_id
), players AS (
    SELECT profiles.id AS user_id, coalesce(m.points, 0)::BIGINT AS points,
           (coalesce(m.points, 0) + coalesce(m.pending, 0) + offer.points)::BIGINT AS max_points,
           coalesce(m.picks, 0) AS picks_made, offer.open - coalesce(m.open_picks, 0) AS open_left,
           greatest(ceil(0.75 * offer.fixtures)::BIGINT - coalesce(m.picks, 0), 0) AS picks_needed
    FROM profiles LEFT JOIN made m ON m.user_id = profiles.id CROSS JOIN offer
), ranks AS (
    SELECT t.max_points, 1 + (SELECT count(*) FROM players p WHERE p.points > t.max_points) AS best_rank
    FROM (SELECT DISTINCT max_points FROM players) t
)
SELECT user_id, points, max_points, best_rank, picks_made, open_left, picks_needed, picks_needed <= open_left AS can_be_eligible
FROM players JOIN ranks USING (max_points)
