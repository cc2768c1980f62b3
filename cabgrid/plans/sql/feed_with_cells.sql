-- The feed's messages about kept trips.
SELECT *, $pickup_cell AS start_cell, $dropoff_cell AS end_cell
FROM trip_feed
WHERE $is_valid AND $is_on_grid
