-- The fixture store with final odds frozen on priced due fixtures.
WITH o_newest AS (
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
    FROM fixtures s LEFT JOIN prices p ON p.home_team = s.home_team AND p.away_team = s.away_team
), updated AS (
    SELECT id, matchday, kickoff_utc, home_team, away_team, home_crest, away_crest, status, home_score, away_score,
           CASE WHEN TRUE AND due_freeze AND priced THEN home_price ELSE home_odds END AS home_odds,
           CASE WHEN TRUE AND due_freeze AND priced THEN draw_price ELSE draw_odds END AS draw_odds,
           CASE WHEN TRUE AND due_freeze AND priced THEN away_price ELSE away_odds END AS away_odds,
           CASE WHEN due_preview AND FALSE THEN home_price ELSE preview_home_odds END AS preview_home_odds,
           CASE WHEN due_preview AND FALSE THEN draw_price ELSE preview_draw_odds END AS preview_draw_odds,
           CASE WHEN due_preview AND FALSE THEN away_price ELSE preview_away_odds END AS preview_away_odds,
           CASE WHEN due_preview AND FALSE THEN TIMESTAMPTZ '2025-01-18 15:40:00+00' ELSE preview_synced_at END AS preview_synced_at,
           synced_at
    FROM with_price
)
SELECT updated.id, updated.matchday, updated.kickoff_utc AT TIME ZONE 'UTC' AS kickoff_utc, updated.home_team, updated.away_team, updated.home_crest, updated.away_crest, updated.status, updated.home_score, updated.away_score, updated.home_odds, updated.draw_odds, updated.away_odds, updated.preview_home_odds, updated.preview_draw_odds, updated.preview_away_odds, updated.preview_synced_at AT TIME ZONE 'UTC' AS preview_synced_at, updated.synced_at AT TIME ZONE 'UTC' AS synced_at FROM updated
