-- The stored lines that are reports, with their fields; null where empty or missing.
SELECT *, list_transform(regexp_split_to_array(line, '[|,]'), lambda t: nullif(nullif(t, ''), 'NULL')) AS f
FROM old_report_lines
WHERE regexp_full_match(
        line, '(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?[|,]){2}([^|,]*[|,]){20}[+-]?\d+')
  AND try_cast(regexp_split_to_array(line, '[|,]')[1] AS timestamp) IS NOT NULL
  AND try_cast(regexp_split_to_array(line, '[|,]')[2] AS timestamp) IS NOT NULL
  AND try_cast(regexp_split_to_array(line, '[|,]')[23] AS bigint) IS NOT NULL
