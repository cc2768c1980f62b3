SELECT source_file, column_name, count(texts[position]) AS filled,
       CASE filled WHEN 0 THEN 'string'
                   WHEN count(try_cast(wholes[position] AS int)) THEN 'int'
                   WHEN count(wholes[position]) THEN 'bigint'
                   WHEN count(numbers[position]) THEN 'double'
                   WHEN count(times[position]) THEN 'timestamp'
                   ELSE 'string' END AS inferred_type
FROM (SELECT *, unnest(range(1, 18)) AS position FROM $line_fields)
JOIN $trip_columns USING (position)
GROUP BY source_file, column_name
