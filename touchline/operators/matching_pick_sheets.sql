-- Pairs of players whose own picks agree on every fixture of a matchday.
WITH own AS (
    SELECT p.user_id, p.fixture_id, p.pick, p.updated_at, f.matchday
    FROM predictions p JOIN fixtures f ON f.id = p.fixture_id
    WHERE coalesce(p.source, 'manual') = 'manual' AND f.matchday IS NOT NULL
), days AS (
    SELECT matchday, count(*) AS fixtures FROM fixtures GROUP BY matchday
), complete AS (
    SELECT user_id, matchday FROM own JOIN days USING (matchday) GROUP BY user_id, matchday, fixtures HAVING count(*) = fixtures
), sheets AS (
    SELECT own.* FROM own SEMI JOIN complete USING (user_id, matchday)
), agreed AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b, a.matchday, min(abs(epoch_us(a.updated_at) - epoch_us(b.updated_at))) AS apart
    FROM sheets a JOIN sheets b ON a.fixture_id = b.fixture_id AND a.user_id < b.user_id
    GROUP BY ALL HAVING bool_and(a.pick = b.pick)
)
SELECT user_a, user_b, count(*) AS matchdays, min(apart) / 1000000 AS closest_seconds FROM agreed GROUP BY ALL
