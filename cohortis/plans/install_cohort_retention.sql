-- Retention rates per app, network, site and UTC install day.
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
  SELECT app_id, device_id, t AS anchor_t, network_id, site_id FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id, device_id
                                 ORDER BY t DESC, network_id DESC, site_id DESC) AS rn
    FROM r WHERE inst AND t IS NOT NULL AND t <> 0) WHERE rn = 1), flags AS (
  SELECT a.app_id, a.device_id, a.network_id, a.site_id, a.anchor_t,
    max(CASE WHEN x.t - CAST(a.anchor_t AS HUGEINT) > 86400 AND x.t - CAST(a.anchor_t AS HUGEINT) <= 172800 THEN 1 ELSE 0 END) AS d1,
    max(CASE WHEN x.t - CAST(a.anchor_t AS HUGEINT) > 172800 AND x.t - CAST(a.anchor_t AS HUGEINT) <= 259200 THEN 1 ELSE 0 END) AS d2,
    max(CASE WHEN x.t - CAST(a.anchor_t AS HUGEINT) > 259200 THEN 1 ELSE 0 END) AS d3
  FROM anchor a LEFT JOIN r x ON x.app_id = a.app_id AND x.device_id = a.device_id
    AND x.network_id = a.network_id AND x.site_id = a.site_id AND NOT x.inst AND x.t IS NOT NULL
  GROUP BY ALL)
SELECT app_id, network_id, site_id, strftime(make_timestamp(anchor_t * 1000000), '%Y-%m-%d') AS install_day,
  count(*) AS installs,
  CAST(sum(coalesce(d1, 0)) AS BIGINT) AS day1_devices,
  CAST(sum(coalesce(d2, 0)) AS BIGINT) AS day2_devices,
  CAST(sum(coalesce(d3, 0)) AS BIGINT) AS day3_plus_devices,
  sum(coalesce(d1, 0)) / count(*) AS day1_rate,
  sum(coalesce(d2, 0)) / count(*) AS day2_rate,
  sum(coalesce(d3, 0)) / count(*) AS day3_plus_rate
FROM flags WHERE anchor_t BETWEEN 0 AND 253402300799
GROUP BY ALL
