WITH lines AS $line_fields,
unreadable AS (
    SELECT line_id, string_agg(column_name, ',' ORDER BY position) AS names
    FROM (SELECT *, unnest(range(1, 18)) AS position FROM lines)
    JOIN $trip_columns USING (position)
    WHERE texts[position] IS NOT NULL
      AND CASE column_type WHEN 'TIMESTAMP' THEN times[position] IS NULL
                           WHEN 'INTEGER' THEN try_cast(wholes[position] AS int) IS NULL
                           WHEN 'DOUBLE' THEN numbers[position] IS NULL END
    GROUP BY ALL)
SELECT line_id, source_file,
       CASE WHEN trim(line) = '' THEN 'blank'
            WHEN texts[1] = 'medallion' THEN 'header'
            WHEN len(texts) < 17 THEN 'too_few_fields'
            WHEN len(texts) > 17 THEN 'too_many_fields'
            WHEN names IS NOT NULL THEN 'bad_value' END AS fault,
       if(trim(line) = '', 0, len(texts))::int AS field_count,
       coalesce(names, '') AS bad_columns
FROM lines
LEFT JOIN unreadable USING (line_id)
WHERE fault IS NOT NULL
