WITH boxes AS (SELECT * FROM grid_map WHERE NOT isnan(east) AND NOT isnan(north)),
located AS (
    SELECT *,
           (SELECT min(box_id) FROM boxes
            WHERE west <= pickup_longitude AND pickup_longitude < east
              AND south <= pickup_latitude AND pickup_latitude < north) AS start_box_id,
           (SELECT min(box_id) FROM boxes
            WHERE west <= dropoff_longitude AND dropoff_longitude < east
              AND south <= dropoff_latitude AND dropoff_latitude < north) AS end_box_id
    FROM $trips_in_grid)
SELECT medallion, hack_license, pickup_datetime, dropoff_datetime,
       start_box_id, s.district AS start_district, end_box_id, e.district AS end_district
FROM located
LEFT JOIN boxes s ON s.box_id = start_box_id
LEFT JOIN boxes e ON e.box_id = end_box_id
