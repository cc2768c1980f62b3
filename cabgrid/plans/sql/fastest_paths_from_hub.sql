WITH RECURSIVE routes AS MATERIALIZED (
    SELECT start_cell, end_cell, count(*) AS n, quantile_disc(duration, 0.5) AS cost
    FROM (SELECT *, date_sub('second', pickup_datetime, dropoff_datetime) AS duration FROM $trips_with_cells)
    WHERE duration >= 1
    GROUP BY ALL),
best(cell, seconds, legs) USING KEY (cell) AS (
    (SELECT start_cell, 0::bigint, 0 FROM routes GROUP BY start_cell ORDER BY sum(n) DESC, start_cell LIMIT 1)
    UNION ALL
    (SELECT end_cell, best.seconds + cost, best.legs + 1
     FROM best
     JOIN routes ON start_cell = best.cell
     LEFT JOIN recurring.best AS known ON known.cell = end_cell
     WHERE known.cell IS NULL OR (best.seconds + cost, best.legs + 1) < (known.seconds, known.legs)
     QUALIFY row_number() OVER (PARTITION BY end_cell ORDER BY best.seconds + cost, best.legs) = 1))
SELECT * FROM best
