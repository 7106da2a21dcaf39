-- The fixture store merged with the newest match feed.
WITH m_src AS (
    SELECT * FROM feed_payloads WHERE feed = 'matches' AND ok ORDER BY fetched_at DESC, payload_id DESC LIMIT 1
), m_list AS (
    SELECT payload_id, fetched_at, CAST(json_extract(body, '$.matches') AS JSON[]) AS l FROM m_src
), m_elems AS (
    SELECT payload_id, fetched_at, unnest(l) AS j, generate_subscripts(l, 1) AS pos FROM m_list
), m_rows AS (
    SELECT payload_id, fetched_at, TRY_CAST(j->>'$.id' AS BIGINT) AS id,
           TRY_CAST(j->>'$.matchday' AS INTEGER) AS matchday,
           TRY_CAST(j->>'$.utcDate' AS TIMESTAMPTZ) AS kickoff_utc,
           coalesce(j->>'$.homeTeam.shortName', j->>'$.homeTeam.name', 'TBD') AS home_team,
           coalesce(j->>'$.awayTeam.shortName', j->>'$.awayTeam.name', 'TBD') AS away_team,
           j->>'$.homeTeam.crest' AS home_crest, j->>'$.awayTeam.crest' AS away_crest,
           j->>'$.status' AS status,
           TRY_CAST(j->>'$.score.fullTime.home' AS INTEGER) AS home_score,
           TRY_CAST(j->>'$.score.fullTime.away' AS INTEGER) AS away_score
    FROM m_elems
    WHERE TRY_CAST(j->>'$.id' AS BIGINT) IS NOT NULL AND TRY_CAST(j->>'$.id' AS BIGINT) <> 0
      AND j->>'$.utcDate' IS NOT NULL AND j->>'$.utcDate' <> ''
    QUALIFY row_number() OVER (PARTITION BY payload_id, TRY_CAST(j->>'$.id' AS BIGINT) ORDER BY pos DESC) = 1
), merged AS (
    SELECT coalesce(n.id, f.id) AS id,
           CASE WHEN n.id IS NOT NULL THEN n.matchday ELSE f.matchday END AS matchday,
           CASE WHEN n.id IS NOT NULL THEN n.kickoff_utc ELSE f.kickoff_utc END AS kickoff_utc,
           CASE WHEN n.id IS NOT NULL THEN n.home_team ELSE f.home_team END AS home_team,
           CASE WHEN n.id IS NOT NULL THEN n.away_team ELSE f.away_team END AS away_team,
           CASE WHEN n.id IS NOT NULL THEN n.home_crest ELSE f.home_crest END AS home_crest,
           CASE WHEN n.id IS NOT NULL THEN n.away_crest ELSE f.away_crest END AS away_crest,
           CASE WHEN n.id IS NOT NULL THEN n.status ELSE f.status END AS status,
           CASE WHEN n.id IS NOT NULL THEN n.home_score ELSE f.home_score END AS home_score,
           CASE WHEN n.id IS NOT NULL THEN n.away_score ELSE f.away_score END AS away_score,
           f.home_odds, f.draw_odds, f.away_odds, f.preview_home_odds, f.preview_draw_odds, f.preview_away_odds,
           f.preview_synced_at,
           CASE WHEN n.id IS NOT NULL THEN TIMESTAMPTZ '2025-01-18 15:40:00+00' ELSE f.synced_at END AS synced_at
    FROM fixtures f FULL OUTER JOIN m_rows n ON n.id = f.id
)
SELECT merged.id, merged.matchday, merged.kickoff_utc AT TIME ZONE 'UTC' AS kickoff_utc, merged.home_team, merged.away_team, merged.home_crest, merged.away_crest, merged.status, merged.home_score, merged.away_score, merged.home_odds, merged.draw_odds, merged.away_odds, merged.preview_home_odds, merged.preview_draw_odds, merged.preview_away_odds, merged.preview_synced_at AT TIME ZONE 'UTC' AS preview_synced_at, merged.synced_at AT TIME ZONE 'UTC' AS synced_at FROM merged
