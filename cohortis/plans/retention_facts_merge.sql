-- Fact table after replacing every device present in the fresh install retention.
WITH r AS (
  SELECT coalesce(app_id, 'NULL') AS app_id,
         coalesce(ios_ifa, android_id, open_udid, 'NULL') AS device_id,
         CASE WHEN ios_ifa IS NOT NULL THEN 'ios_ifa' WHEN android_id IS NOT NULL THEN 'android_id'
              WHEN open_udid IS NOT NULL THEN 'open_udid' ELSE 'NULL' END AS user_id_type,
         coalesce(network_id, 'NULL') AS network_id,
         coalesce(site_id, 'NULL') AS site_id,
         CASE WHEN regexp_full_match(trim("timestamp", ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim("timestamp", ' ') AS BIGINT) END AS t,
         coalesce(event_annotation = 'install', false) AS inst
  FROM tracking_events
), anchor AS (
  SELECT app_id, device_id, t AS at, network_id, site_id, user_id_type FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id, device_id
                                 ORDER BY t DESC, network_id DESC, site_id DESC, user_id_type DESC) AS rn
    FROM r WHERE inst AND t IS NOT NULL AND t <> 0) WHERE rn = 1
), act AS (
  SELECT app_id, device_id, network_id, site_id, CAST(t AS HUGEINT) AS t
  FROM r WHERE NOT inst AND t IS NOT NULL
), flags AS (
  SELECT a.app_id, a.device_id, a.network_id, a.site_id,
    CAST(max(CASE WHEN x.t - a.at > 86400 AND x.t - a.at <= 172800 THEN 1 ELSE 0 END) AS INTEGER) AS day1,
    CAST(max(CASE WHEN x.t - a.at > 172800 AND x.t - a.at <= 259200 THEN 1 ELSE 0 END) AS INTEGER) AS day2,
    CAST(max(CASE WHEN x.t - a.at > 259200 THEN 1 ELSE 0 END) AS INTEGER) AS day3_plus,
    a.user_id_type
  FROM anchor a JOIN act x USING (app_id, device_id, network_id, site_id)
  GROUP BY a.app_id, a.device_id, a.network_id, a.site_id, a.user_id_type
), fresh AS (SELECT * FROM flags WHERE day1 + day2 + day3_plus > 0)
SELECT f.* FROM retention_facts f
WHERE NOT EXISTS (SELECT 1 FROM fresh n WHERE n.app_id = f.app_id AND n.device_id = f.device_id)
UNION ALL
SELECT * FROM fresh
