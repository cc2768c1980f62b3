WITH marked AS (
    SELECT *, pickup_datetime > INTERVAL 2 HOUR + max(dropoff_datetime) OVER (
                  PARTITION BY hack_license ORDER BY pickup_datetime
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM $trips_in_grid
    WHERE hack_license IS NOT NULL
      AND dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 3 HOUR)
SELECT hack_license, min(pickup_datetime) AS shift_start, max(dropoff_datetime) AS shift_end,
       count(*) AS trips, count(DISTINCT medallion) AS cabs,
       coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS revenue
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY hack_license ORDER BY pickup_datetime) AS shift
    FROM marked)
GROUP BY hack_license, shift
