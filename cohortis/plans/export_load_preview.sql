-- Distinct good result lines against the warehouse facts.
WITH f AS (SELECT string_split(line, chr(9)) AS x FROM export_lines), good AS (
  SELECT x[1] AS app_id, x[2] AS device_id, x[3] AS network_id, x[4] AS site_id,
         CAST(x[5] AS INTEGER) AS day1, CAST(x[6] AS INTEGER) AS day2, CAST(x[7] AS INTEGER) AS day3_plus, count(*) AS waiting
  FROM f WHERE len(x) = 7 AND x[5] IN ('0', '1') AND x[6] IN ('0', '1') AND x[7] IN ('0', '1')
  GROUP BY ALL)
SELECT *, CASE
    WHEN EXISTS (SELECT 1 FROM retention_facts t WHERE t.app_id = g.app_id AND t.device_id = g.device_id
                 AND t.network_id = g.network_id AND t.site_id = g.site_id
                 AND t.day1 = g.day1 AND t.day2 = g.day2 AND t.day3_plus = g.day3_plus) THEN 'loaded'
    WHEN EXISTS (SELECT 1 FROM retention_facts t WHERE t.app_id = g.app_id AND t.device_id = g.device_id) THEN 'conflict'
    ELSE 'new' END AS status
FROM good g
