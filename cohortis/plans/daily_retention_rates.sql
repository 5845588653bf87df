-- Shares of retained devices per app and UTC install day.
WITH r AS (
  SELECT coalesce(app_id, 'NULL') AS app_id,
         coalesce(ios_ifa, android_id, open_udid, 'NULL') AS device_id,
         coalesce(network_id, 'NULL') AS network_id,
         coalesce(site_id, 'NULL') AS site_id,
         CASE WHEN regexp_full_match(trim("timestamp", ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim("timestamp", ' ') AS BIGINT) END AS t,
         coalesce(event_annotation = 'install', false) AS inst
  FROM tracking_events
), anchor AS (
  SELECT app_id, device_id, t AS at, network_id, site_id FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id, device_id
                                 ORDER BY t DESC, network_id DESC, site_id DESC) AS rn
    FROM r WHERE inst AND t IS NOT NULL AND t <> 0) WHERE rn = 1), flags AS (
SELECT a.app_id, a.device_id, a.network_id, a.site_id,
  CAST(coalesce(max(CASE WHEN x.t - CAST(a.at AS HUGEINT) > 86400 AND x.t - CAST(a.at AS HUGEINT) <= 172800 THEN 1 ELSE 0 END), 0) AS INTEGER) AS day1,
  CAST(coalesce(max(CASE WHEN x.t - CAST(a.at AS HUGEINT) > 172800 AND x.t - CAST(a.at AS HUGEINT) <= 259200 THEN 1 ELSE 0 END), 0) AS INTEGER) AS day2,
  CAST(coalesce(max(CASE WHEN x.t - CAST(a.at AS HUGEINT) > 259200 THEN 1 ELSE 0 END), 0) AS INTEGER) AS day3_plus,
  a.at AS install_time
FROM anchor a LEFT JOIN r x
  ON x.app_id = a.app_id AND x.device_id = a.device_id AND x.network_id = a.network_id
 AND x.site_id = a.site_id AND NOT x.inst AND x.t IS NOT NULL
GROUP BY a.app_id, a.device_id, a.network_id, a.site_id, a.at)
SELECT app_id, strftime(make_timestamp(install_time * 1000000), '%Y-%m-%d') AS install_day, count(*) AS installs,
  avg(day1) AS day1_rate, avg(day2) AS day2_rate, avg(day3_plus) AS day3_plus_rate
FROM flags WHERE install_time BETWEEN 0 AND 253402300799 GROUP BY ALL
