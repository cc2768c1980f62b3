SELECT * EXCLUDE (line_id) FROM $line_trips WHERE $is_valid
