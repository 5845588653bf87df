-- Good result lines bound by position: seven fields, flags exactly 0 or 1.
WITH f AS (SELECT string_split(line, chr(9)) AS x FROM export_lines)
SELECT x[1] AS app_id, x[2] AS device_id, x[3] AS network_id, x[4] AS site_id,
       CAST(x[5] AS INTEGER) AS day1, CAST(x[6] AS INTEGER) AS day2, CAST(x[7] AS INTEGER) AS day3_plus
FROM f
WHERE len(x) = 7 AND x[5] IN ('0', '1') AND x[6] IN ('0', '1') AND x[7] IN ('0', '1')
