WITH counts AS (
    SELECT factor,
           array_to_string([ceil(part::int / factor)::int FOR part IN split(start_cell, '.')], '.') AS start_cell,
           array_to_string([ceil(part::int / factor)::int FOR part IN split(end_cell, '.')], '.') AS end_cell,
           count(*) AS trips, max(dropoff_datetime) AS newest
    FROM (SELECT *, unnest([1, 2, 4, 10]) AS factor FROM $trips_with_cells)
    GROUP BY 1, 2, 3)
SELECT factor,
       row_number() OVER (PARTITION BY factor
                          ORDER BY trips DESC, newest DESC, start_cell, end_cell)::int AS route_rank,
       start_cell, end_cell, trips
FROM counts
QUALIFY route_rank <= 10
