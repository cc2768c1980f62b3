WITH trips AS MATERIALIZED $line_trips
SELECT * FROM $wide_report_cell
