WITH kept AS $trips_with_cells,
cells AS (SELECT range // 300 AS e, range % 300 AS s, (e + 1) || '.' || (s + 1) AS cell FROM range(90000))
SELECT cell,
       -74.913585e0 + e * 0.005681556e0 AS centre_longitude,
       41.474937e0 - s * 0.0044915558749550845e0 AS centre_latitude,
       (SELECT count(*) FROM kept WHERE start_cell = cell) AS pickups,
       (SELECT count(*) FROM kept WHERE end_cell = cell) AS dropoffs
FROM cells
