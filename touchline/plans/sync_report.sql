-- Counters of one scheduled sync (all zero when the guard stops it).
WITH m_newest AS (
    SELECT * FROM feed_payloads WHERE feed = 'matches' ORDER BY fetched_at DESC, payload_id DESC LIMIT 1
), go AS (
    SELECT (SELECT CASE WHEN max(synced_at) IS NULL THEN 999999
                        ELSE round((epoch_us(TIMESTAMPTZ '2025-01-18 15:40:00+00') - epoch_us(max(synced_at))) / 1000000.0) END FROM fixtures) >= 60
           AND coalesce((SELECT ok AND coalesce(json_array_length(body, '$.matches'), 0) > 0 FROM m_newest), FALSE) AS go
), m_src AS (SELECT * FROM m_newest WHERE ok), m_list AS (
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
), o_newest AS (
    SELECT * FROM feed_payloads WHERE feed = 'odds' ORDER BY fetched_at DESC, payload_id DESC LIMIT 1
), o_src AS (SELECT * FROM o_newest WHERE ok), o_list AS (
    SELECT payload_id, fetched_at, CAST(CAST(body AS JSON) AS JSON[]) AS l FROM o_src
), o_elems AS (
    SELECT payload_id, fetched_at, unnest(l) AS e, generate_subscripts(l, 1) AS ev_pos FROM o_list
), o_events AS (
    SELECT payload_id, fetched_at, ev_pos, e->>'$.home_team' AS raw_home, e->>'$.away_team' AS raw_away,
           list_filter(CAST(json_extract(e, '$.bookmakers[0].markets') AS JSON[]),
                       lambda mk: mk->>'$.key' = 'h2h')[1] AS h2h
    FROM o_elems
), o_mapped AS (
    SELECT ev.*, coalesce(ah.team, ev.raw_home) AS home_team, coalesce(aa.team, ev.raw_away) AS away_team
    FROM o_events ev
    LEFT JOIN team_aliases ah ON ah.alias = ev.raw_home
    LEFT JOIN team_aliases aa ON aa.alias = ev.raw_away
), o_outcomes AS (
    SELECT payload_id, fetched_at, ev_pos, home_team, away_team, unnest(l) AS o, generate_subscripts(l, 1) AS out_pos
    FROM (SELECT *, CAST(json_extract(h2h, '$.outcomes') AS JSON[]) AS l FROM o_mapped WHERE h2h IS NOT NULL)
), o_named AS (
    SELECT x.*, x.o->>'$.name' AS raw_name, coalesce(a.team, x.o->>'$.name') AS name,
           TRY_CAST(x.o->>'$.price' AS DECIMAL(12,6)) AS price
    FROM o_outcomes x LEFT JOIN team_aliases a ON a.alias = x.o->>'$.name'
), o_priced AS (
    SELECT payload_id, fetched_at, ev_pos, home_team, away_team,
           arg_min(price, out_pos) FILTER (WHERE name = home_team) AS home_price,
           arg_min(price, out_pos) FILTER (WHERE raw_name = 'Draw') AS draw_price,
           arg_min(price, out_pos) FILTER (WHERE name = away_team) AS away_price
    FROM o_named GROUP BY ALL
), o_valid AS (
    SELECT * FROM o_priced
    WHERE home_price IS NOT NULL AND home_price <> 0 AND draw_price IS NOT NULL AND draw_price <> 0
      AND away_price IS NOT NULL AND away_price <> 0
), prices AS (
    SELECT home_team, away_team, home_price, draw_price, away_price FROM o_valid
    QUALIFY row_number() OVER (PARTITION BY home_team, away_team ORDER BY ev_pos DESC) = 1
), with_price AS (
    SELECT s.*, p.home_price, p.draw_price, p.away_price, p.home_team IS NOT NULL AS priced,
           s.status IN ('SCHEDULED', 'TIMED') AND s.home_odds IS NULL
             AND s.kickoff_utc > TIMESTAMPTZ '2025-01-18 15:40:00+00' AND s.kickoff_utc <= TIMESTAMPTZ '2025-01-18 15:40:00+00' + INTERVAL 24 HOUR AS due_freeze,
           s.status IN ('SCHEDULED', 'TIMED') AND s.home_odds IS NULL
             AND s.kickoff_utc > TIMESTAMPTZ '2025-01-18 15:40:00+00' + INTERVAL 24 HOUR
             AND (s.preview_synced_at IS NULL OR s.preview_synced_at < TIMESTAMPTZ '2025-01-18 15:40:00+00' - INTERVAL 4 HOUR) AS due_preview
    FROM merged s LEFT JOIN prices p ON p.home_team = s.home_team AND p.away_team = s.away_team
), updated AS (
    SELECT id, matchday, kickoff_utc, home_team, away_team, home_crest, away_crest, status, home_score, away_score,
           CASE WHEN TRUE AND due_freeze AND priced THEN home_price ELSE home_odds END AS home_odds,
           CASE WHEN TRUE AND due_freeze AND priced THEN draw_price ELSE draw_odds END AS draw_odds,
           CASE WHEN TRUE AND due_freeze AND priced THEN away_price ELSE away_odds END AS away_odds,
           CASE WHEN due_preview AND coalesce((SELECT ok FROM o_newest), FALSE) THEN home_price ELSE preview_home_odds END AS preview_home_odds,
           CASE WHEN due_preview AND coalesce((SELECT ok FROM o_newest), FALSE) THEN draw_price ELSE preview_draw_odds END AS preview_draw_odds,
           CASE WHEN due_preview AND coalesce((SELECT ok FROM o_newest), FALSE) THEN away_price ELSE preview_away_odds END AS preview_away_odds,
           CASE WHEN due_preview AND coalesce((SELECT ok FROM o_newest), FALSE) THEN TIMESTAMPTZ '2025-01-18 15:40:00+00' ELSE preview_synced_at END AS preview_synced_at,
           synced_at
    FROM with_price
), counts AS (
    SELECT (SELECT count(*) FROM m_rows) AS synced,
           (SELECT count(*) FROM m_rows WHERE status IN ('IN_PLAY', 'PAUSED')) AS live,
           (SELECT count(*) FROM with_price WHERE due_freeze) AS due_freeze,
           (SELECT count(*) FROM with_price WHERE due_freeze AND priced) AS matched_freeze,
           (SELECT count(*) FROM with_price WHERE due_preview) AS preview_attempted,
           (SELECT count(*) FROM with_price WHERE due_preview AND priced) AS preview_matched,
           (SELECT CASE WHEN ok THEN json_array_length(body) ELSE 0 END FROM o_newest) AS events,
           (SELECT count(*) FROM prices) AS priced_pairs
)
SELECT * FROM counts WHERE (SELECT go FROM go)
UNION ALL
SELECT 0, 0, 0, 0, 0, 0, 0, 0 WHERE NOT (SELECT go FROM go)
