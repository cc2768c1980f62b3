SELECT hack_license, count(*) AS trips, count(*) - count(gap) AS incomplete,
       count(*) FILTER (gap > 0.005) AS mismatched,
       mismatched / nullif(count(gap), 0) AS mismatch_share,
       coalesce(sum(gap) FILTER (gap > 0.005), 0) AS mismatch_amount
FROM (
    SELECT hack_license,
           total_amount - (fare_amount + surcharge + mta_tax + tip_amount + tolls_amount) AS difference,
           if(isfinite(difference), abs(difference), NULL) AS gap
    FROM trips)
GROUP BY hack_license
