-- Every team spelling of the ok odds payloads with its canonical name.
WITH c_src AS (SELECT * FROM feed_payloads WHERE feed = 'odds' AND ok), o_list AS (
    SELECT payload_id, fetched_at, CAST(CAST(body AS JSON) AS JSON[]) AS l FROM c_src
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
), names AS (
    SELECT raw_home AS raw_name FROM o_events UNION SELECT raw_away FROM o_events
)
SELECT n.raw_name, coalesce(a.team, n.raw_name) AS team
FROM names n LEFT JOIN team_aliases a ON a.alias = n.raw_name WHERE n.raw_name IS NOT NULL
