-- Open fixtures with all three final odds.
SELECT id, home_odds, draw_odds, away_odds
FROM fixtures
WHERE status IN ('SCHEDULED', 'TIMED') AND kickoff_utc - INTERVAL 2 HOUR > TIMESTAMPTZ '2025-01-18 15:40:00+00'
  AND home_odds IS NOT NULL AND draw_odds IS NOT NULL AND away_odds IS NOT NULL
