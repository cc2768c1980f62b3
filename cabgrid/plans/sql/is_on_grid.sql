-- Condition: both ends of the trip are on the default grid.
pickup_longitude BETWEEN -74.916425778e0 AND -73.211958978e0
AND dropoff_longitude BETWEEN -74.916425778e0 AND -73.211958978e0
AND pickup_latitude BETWEEN 40.129716015450946e0 AND 41.47718277793747e0
AND dropoff_latitude BETWEEN 40.129716015450946e0 AND 41.47718277793747e0
-- Parquet's statistics leave NaN out, and by them DuckDB may skip an upper bound that NaN would fail.
AND (pickup_longitude + dropoff_longitude + pickup_latitude + dropoff_latitude)::varchar NOT LIKE '%nan'
