WITH rules(rule_host, rule_path, verdict) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
         ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
), spellings AS (
  SELECT page_id, host, path, true AS as_written FROM parts
  UNION ALL
  SELECT page_id, regexp_replace(regexp_replace(host, '(?s)^.*@', ''), '\.?(:\d*)?$', ''),
         if(path = '', '/', path), false
  FROM parts
), best AS (
  SELECT page_id, if(as_written, rule_host || rule_path, NULL) AS rule, verdict
  FROM spellings JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY as_written DESC, length(rule_host || rule_path) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN best USING (page_id)
