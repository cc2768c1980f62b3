-- The columns of a trip record.
SELECT row_number() OVER () AS position, column_name, column_type FROM (DESCRIBE trips)
