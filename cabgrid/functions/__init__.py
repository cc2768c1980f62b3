"""Column expressions for grid cells, timestamps, numbers and strict parsing, using only built-in SQL functions."""
