-- Installed devices by the delay of their first matching purchase.
WITH r AS (
  SELECT coalesce(app_id, 'NULL') AS app_id,
         coalesce(ios_ifa, android_id, open_udid, 'NULL') AS device_id,
         coalesce(network_id, 'NULL') AS network_id,
         coalesce(site_id, 'NULL') AS site_id,
         CASE WHEN regexp_full_match(trim("timestamp", ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim("timestamp", ' ') AS BIGINT) END AS t,
         coalesce(event_annotation = 'install', false) AS inst, coalesce(event_annotation = 'iap', false) AS iap
  FROM tracking_events
), anchor AS (
  SELECT app_id, device_id, t AS at, network_id, site_id FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id, device_id
                                 ORDER BY t DESC, network_id DESC, site_id DESC) AS rn
    FROM r WHERE inst AND t IS NOT NULL AND t <> 0) WHERE rn = 1), first AS (
  SELECT a.app_id, a.device_id, a.network_id, min(r.t - a.at) AS x
  FROM anchor a LEFT JOIN r ON r.app_id = a.app_id AND r.device_id = a.device_id AND r.network_id = a.network_id
    AND r.site_id = a.site_id AND r.iap AND r.t >= a.at
  GROUP BY ALL)
SELECT app_id, network_id, count(*) AS installs, count(*) FILTER (x <= 86400) AS day0,
  count(*) FILTER (x > 86400 AND x <= 172800) AS day1, count(*) FILTER (x > 172800 AND x <= 259200) AS day2,
  count(*) FILTER (x > 259200) AS day3_plus, count(*) FILTER (x IS NULL) AS no_purchase
FROM first GROUP BY ALL
