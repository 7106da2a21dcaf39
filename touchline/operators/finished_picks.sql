-- Every pick with its FINISHED fixture's score and final odds.
SELECT p.user_id, p.fixture_id, p.pick, f.home_score, f.away_score, f.home_odds, f.draw_odds, f.away_odds
FROM predictions p JOIN fixtures f ON f.id = p.fixture_id
WHERE f.status = 'FINISHED'
