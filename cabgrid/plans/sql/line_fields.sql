-- Each raw line with its fields as text, and with each field read as every type; null if unreadable.
SELECT *,
       list_transform(texts, lambda t: if(regexp_full_match(t, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'),
                                          try_cast(t AS timestamp), NULL)) AS times,
       list_transform(texts, lambda t: if(regexp_full_match(t, '[+-]?\d+'),
                                          try_cast(t AS bigint), NULL)) AS wholes,
       list_transform(texts, lambda t: if(regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN'),
                                          try_cast(t AS double), NULL)) AS numbers
FROM (
    SELECT *,
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                          lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS texts
    FROM trip_lines)
