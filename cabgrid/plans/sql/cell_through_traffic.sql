WITH routes AS (
    SELECT start_cell, end_cell, count(*) AS trips,
           row_number() OVER (ORDER BY count(*) DESC, max(dropoff_datetime) DESC, start_cell, end_cell) AS place,
           split_part(start_cell, '.', 1)::int AS e0, split_part(start_cell, '.', 2)::int AS s0,
           split_part(end_cell, '.', 1)::int AS e1, split_part(end_cell, '.', 2)::int AS s1
    FROM $trips_with_cells
    GROUP BY start_cell, end_cell),
columns_between AS (SELECT *, unnest(generate_series(least(e0, e1), greatest(e0, e1))) AS e FROM routes),
cells_between AS (SELECT *, unnest(generate_series(least(s0, s1), greatest(s0, s1))) AS s FROM columns_between),
-- A line meets a square's interior if it passes closer to the centre than the furthest corner does.
crossed AS (
    SELECT *, e || '.' || s AS cell, cell NOT IN (start_cell, end_cell) AS passes
    FROM cells_between
    WHERE 2 * abs((e1 - e0) * (s - s0) - (s1 - s0) * (e - e0)) < greatest(abs(e1 - e0) + abs(s1 - s0), 1))
SELECT cell, sum(trips)::bigint AS trips, coalesce(sum(trips) FILTER (passes), 0)::bigint AS through_trips,
       arg_min(start_cell, place) FILTER (passes) AS main_start_cell,
       arg_min(end_cell, place) FILTER (passes) AS main_end_cell
FROM crossed
GROUP BY cell
