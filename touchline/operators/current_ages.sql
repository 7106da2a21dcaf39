-- Age at signup plus whole years since the account was created.
WITH c AS (
    SELECT id, age_at_signup, created_at AT TIME ZONE 'UTC' AS c, TIMESTAMPTZ '2025-01-18 15:40:00+00' AT TIME ZONE 'UTC' AS t FROM profiles
), y AS (
    SELECT *, year(t) - year(c) AS n FROM c
), anniversary AS (
    SELECT *,
           CASE WHEN month(c) = 2 AND day(c) = 29
                     AND NOT ((year(c) + n) % 4 = 0 AND ((year(c) + n) % 100 <> 0 OR (year(c) + n) % 400 = 0))
                THEN make_timestamp(year(c) + n, 3, 1, hour(c), minute(c), second(c) + microsecond(c) % 1000000 / 1e6)
                ELSE make_timestamp(year(c) + n, month(c), day(c), hour(c), minute(c), second(c) + microsecond(c) % 1000000 / 1e6)
           END AS a
    FROM y
)
SELECT id, CAST(age_at_signup + n - CASE WHEN a > t THEN 1 ELSE 0 END AS INTEGER) AS age_now FROM anniversary
