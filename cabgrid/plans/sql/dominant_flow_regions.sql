-- Following its links, every cell of a region arrives at the same cycle or the same dead end.
WITH RECURSIVE routes AS MATERIALIZED $route_counts_cell,
cells AS MATERIALIZED (
    SELECT cell, (SELECT first(end_cell ORDER BY trips DESC, last_dropoff DESC, end_cell)
                  FROM routes WHERE start_cell = cell AND end_cell <> cell) AS main_destination
    FROM (SELECT start_cell AS cell FROM routes UNION SELECT end_cell FROM routes)),
onward(cell, reached) AS (
    SELECT cell, coalesce(main_destination, cell) FROM cells
    UNION
    SELECT onward.cell, main_destination
    FROM onward
    JOIN cells ON cells.cell = reached AND main_destination IS NOT NULL),
sinks AS (
    SELECT cell, min(reached) AS sink
    FROM onward
    WHERE reached IN (SELECT cell FROM onward WHERE cell = reached)
    GROUP BY ALL)
SELECT cell, main_destination, min(cell) OVER (PARTITION BY sink) AS region,
       count(*) OVER (PARTITION BY sink) AS region_cells
FROM cells
JOIN sinks USING (cell)
