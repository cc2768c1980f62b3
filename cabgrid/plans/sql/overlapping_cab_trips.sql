WITH rides AS (
    SELECT DISTINCT medallion, pickup_datetime AS began, dropoff_datetime AS ended
    FROM trips
    WHERE pickup_datetime < dropoff_datetime),
compared AS (
    SELECT a.*, count(*) - 1 AS partners, count(*) FILTER (b.began <= a.began) AS under_way
    FROM rides a
    JOIN rides b ON a.medallion = b.medallion AND a.began < b.ended AND b.began < a.ended
    GROUP BY ALL)
SELECT medallion, count(*) AS trips, count(*) FILTER (partners > 0) AS overlapping_trips,
       (sum(partners) // 2)::bigint AS overlapping_pairs, max(under_way) AS max_at_once
FROM compared
GROUP BY medallion
HAVING overlapping_pairs > 0
