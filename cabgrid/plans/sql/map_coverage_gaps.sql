WITH kept AS MATERIALIZED $trips_with_cells,
ends AS (
    SELECT start_cell AS cell, pickup_longitude AS longitude, pickup_latitude AS latitude FROM kept
    UNION ALL SELECT end_cell, dropoff_longitude, dropoff_latitude FROM kept),
located AS (
    SELECT *, NOT EXISTS (
        SELECT * FROM grid_map
        WHERE west <= longitude AND longitude < east AND NOT isnan(east)
          AND south <= latitude AND latitude < north AND NOT isnan(north)) AS unmapped
    FROM ends)
SELECT cell, count(*) AS trip_ends, count(*) FILTER (unmapped) AS unmapped_ends,
       min(longitude) FILTER (unmapped) AS west, max(longitude) FILTER (unmapped) AS east,
       min(latitude) FILTER (unmapped) AS south, max(latitude) FILTER (unmapped) AS north
FROM located
GROUP BY cell
HAVING unmapped_ends > 0
