WITH named AS MATERIALIZED (
    SELECT lower(trim(start_district, ' ')) AS start_district, lower(trim(end_district, ' ')) AS end_district
    FROM $trips_with_map_boxes)
SELECT *, count(*) AS trips
FROM (
    SELECT 'pair' AS level, start_district, end_district FROM named
    UNION ALL SELECT 'start', start_district, NULL FROM named
    UNION ALL SELECT 'end', NULL, end_district FROM named
    UNION ALL SELECT 'all', NULL, NULL FROM named)
GROUP BY ALL
