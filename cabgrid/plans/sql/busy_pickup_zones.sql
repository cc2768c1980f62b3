WITH RECURSIVE busy AS MATERIALIZED (
    SELECT start_cell AS cell, split_part(cell, '.', 1)::int AS e, split_part(cell, '.', 2)::int AS s,
           count(*) AS pickups
    FROM $trips_with_cells
    GROUP BY start_cell
    QUALIFY count(*) >= avg(count(*)) OVER ()),
touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS other FROM busy a JOIN busy b ON abs(a.e - b.e) <= 1 AND abs(a.s - b.s) <= 1),
connected(cell, other) AS (
    SELECT * FROM touching
    UNION
    SELECT connected.cell, touching.other FROM connected JOIN touching ON touching.cell = connected.other)
SELECT a.cell, a.pickups, min(b.cell) AS zone, count(*) AS zone_cells, sum(b.pickups)::bigint AS zone_pickups
FROM connected
JOIN busy a ON a.cell = connected.cell
JOIN busy b ON b.cell = connected.other
GROUP BY ALL
