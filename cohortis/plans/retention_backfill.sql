-- Install retention of every day folder over it and the seven days after it.
WITH days AS (
  SELECT DISTINCT d, TRY_CAST(d AS DATE) AS day FROM tracking_events
  WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(d AS DATE) IS NOT NULL
), r AS (
  SELECT w.d AS d,
         coalesce(e.app_id, 'NULL') AS app_id,
         coalesce(e.ios_ifa, e.android_id, e.open_udid, 'NULL') AS device_id,
         coalesce(e.network_id, 'NULL') AS network_id, coalesce(e.site_id, 'NULL') AS site_id,
         CAST(CASE WHEN regexp_full_match(trim(e."timestamp", ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(e."timestamp", ' ') AS BIGINT) END AS HUGEINT) AS t,
         coalesce(e.event_annotation = 'install', false) AS inst
  FROM tracking_events e JOIN days x ON x.d = e.d JOIN days w ON x.day - w.day BETWEEN 0 AND 7
), anchor AS (
  SELECT * FROM r WHERE inst AND t <> 0
  QUALIFY row_number() OVER (PARTITION BY d, app_id, device_id ORDER BY t DESC, network_id DESC, site_id DESC) = 1
), flags AS (
  SELECT d, app_id, device_id, network_id, site_id,
         CAST(max(CASE WHEN x.t - a.t > 86400 AND x.t - a.t <= 172800 THEN 1 ELSE 0 END) AS INTEGER) AS day1,
         CAST(max(CASE WHEN x.t - a.t > 172800 AND x.t - a.t <= 259200 THEN 1 ELSE 0 END) AS INTEGER) AS day2,
         CAST(max(CASE WHEN x.t - a.t > 259200 THEN 1 ELSE 0 END) AS INTEGER) AS day3_plus
  FROM anchor a JOIN (SELECT * FROM r WHERE NOT inst AND t IS NOT NULL) x USING (d, app_id, device_id, network_id, site_id)
  GROUP BY ALL
  HAVING max(x.t - a.t) > 86400
)
SELECT * FROM flags
