SELECT * FROM trips WHERE $is_valid
