WITH earnings AS (
    SELECT dropoff_datetime::date AS dropoff_date, start_cell, end_cell, count(*) AS trips,
           sum(cents)::bigint AS revenue_cents,
           coalesce(sum(cents) FILTER (upper(trim(payment_type, ' ')) = 'CRD'), 0)::bigint AS card_cents
    FROM (
        SELECT *, round(total_amount::varchar::decimal(28, 12) * 100) AS cents
        FROM $trips_with_cells
        WHERE total_amount < 1000000 AND NOT isnan(total_amount))
    GROUP BY ALL)
SELECT dropoff_date,
       row_number() OVER (PARTITION BY dropoff_date
                          ORDER BY revenue_cents DESC, start_cell, end_cell)::int AS revenue_rank,
       * EXCLUDE (dropoff_date)
FROM earnings
QUALIFY revenue_rank <= 10
