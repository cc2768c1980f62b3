SELECT least(start_cell, end_cell) AS cell_a, greatest(start_cell, end_cell) AS cell_b,
       count(*) FILTER (start_cell < end_cell) AS a_to_b, count(*) FILTER (start_cell > end_cell) AS b_to_a,
       (a_to_b - b_to_a) / count(*) AS imbalance
FROM $trips_with_cells
WHERE start_cell <> end_cell
GROUP BY cell_a, cell_b
