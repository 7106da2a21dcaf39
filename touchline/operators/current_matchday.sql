-- The lowest matchday among pre-match fixtures, or no row.
SELECT min(matchday) AS matchday FROM fixtures
WHERE status IN ('SCHEDULED', 'TIMED') AND matchday IS NOT NULL
HAVING min(matchday) IS NOT NULL
