SELECT * FROM trips WHERE $is_valid AND $is_on_grid
