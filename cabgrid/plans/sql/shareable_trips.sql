WITH kept AS MATERIALIZED $trips_with_cells
SELECT start_cell, end_cell, count(*) AS trips, count(*) FILTER (partners > 0) AS shareable,
       (sum(partners) // 2)::bigint AS pairs
FROM (
    SELECT *, (SELECT count(*) FROM kept b
               WHERE a.start_cell = b.start_cell AND a.end_cell = b.end_cell AND a.medallion <> b.medallion
                 AND b.pickup_datetime BETWEEN a.pickup_datetime - INTERVAL 300 SECOND
                                           AND a.pickup_datetime + INTERVAL 300 SECOND) AS partners
    FROM kept a)
GROUP BY ALL
HAVING pairs > 0
