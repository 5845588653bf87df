-- Result lines that cannot be loaded: wrong field count, else a bad flag.
WITH f AS (SELECT path, line_no, line, string_split(line, chr(9)) AS x FROM export_lines)
SELECT path, line_no, line,
  CASE WHEN len(x) <> 7 THEN 'field_count' ELSE 'flag' END AS reason
FROM f
WHERE len(x) <> 7 OR x[5] NOT IN ('0', '1') OR x[6] NOT IN ('0', '1') OR x[7] NOT IN ('0', '1')
