-- Stored picks that were written when their fixture was closed.
WITH judged AS (
    SELECT p.*, f.status AS status_now, f.home_score, f.away_score, f.kickoff_utc AS kickoff_now,
           CASE p.pick WHEN 'H' THEN f.home_odds WHEN 'D' THEN f.draw_odds WHEN 'A' THEN f.away_odds END AS price,
           (SELECT max({'since': v.valid_from, 'kickoff': v.kickoff_utc, 'status': v.status})
            FROM fixture_versions v WHERE v.id = p.fixture_id AND v.valid_from <= p.updated_at) AS state
    FROM predictions p LEFT JOIN fixtures f ON f.id = p.fixture_id
), reasons AS (
    SELECT *, CASE WHEN state IS NULL THEN 'unknown'
                   WHEN state.status NOT IN ('SCHEDULED', 'TIMED') THEN 'status'
                   WHEN state.kickoff - INTERVAL 2 HOUR <= updated_at THEN 'locked'
                   WHEN kickoff_now - INTERVAL 2 HOUR <= updated_at THEN 'moved' END AS reason
    FROM judged
)
SELECT user_id, fixture_id, updated_at, coalesce(source, 'manual') AS source, reason,
       CASE reason WHEN 'moved' THEN kickoff_now ELSE state.kickoff END - INTERVAL 2 HOUR AS lock_at,
       CAST(CASE WHEN status_now IS DISTINCT FROM 'FINISHED' OR home_score IS NULL OR away_score IS NULL THEN 0
                 WHEN pick <> CASE WHEN home_score > away_score THEN 'H' WHEN home_score < away_score THEN 'A' ELSE 'D' END THEN 0
                 WHEN price IS NOT NULL THEN least(greatest(round(price * 2, 0), 4), 10)
                 WHEN pick = 'D' THEN 6 ELSE 5 END AS INTEGER) AS points
FROM reasons WHERE reason IS NOT NULL
