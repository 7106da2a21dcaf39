-- The newest ok match payload as fixture rows.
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
)
SELECT id, matchday, kickoff_utc AT TIME ZONE 'UTC' AS kickoff_utc, home_team, away_team, home_crest, away_crest,
       status, home_score, away_score, TIMESTAMP '2025-01-18 15:40:00' AS synced_at
FROM m_rows
