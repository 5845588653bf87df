-- Install retention over both record versions together.
WITH r AS (
  SELECT coalesce(app_id, 'NULL') AS app_id,
         coalesce(ios_ifa, android_id, open_udid, 'NULL') AS device_id,
         coalesce(network_id, 'NULL') AS network_id,
         coalesce(site_id, 'NULL') AS site_id,
         CASE WHEN regexp_full_match(trim("timestamp", ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim("timestamp", ' ') AS BIGINT) END AS t,
         coalesce(event_annotation = 'install', false) AS inst
  FROM (SELECT app_id, ios_ifa, android_id, open_udid, network_id, site_id, event_annotation, "timestamp" FROM tracking_events
        UNION ALL
        SELECT app_id, ios_ifa, android_id, open_udid, network_id, NULL, event_annotation, "timestamp" FROM tracking_legacy)
), anchor AS (
  SELECT app_id, device_id, t AS at, network_id, site_id FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id, device_id
                                 ORDER BY t DESC, network_id DESC, site_id DESC) AS rn
    FROM r WHERE inst AND t IS NOT NULL AND t <> 0) WHERE rn = 1
), act AS (
  SELECT app_id, device_id, network_id, site_id, CAST(t AS HUGEINT) AS t
  FROM r WHERE NOT inst AND t IS NOT NULL
), flags AS (
  SELECT a.app_id, a.device_id, a.network_id, a.site_id,
    CAST(EXISTS (SELECT 1 FROM act x WHERE x.app_id = a.app_id AND x.device_id = a.device_id
                 AND x.network_id = a.network_id AND x.site_id = a.site_id
                 AND x.t - a.at > 86400 AND x.t - a.at <= 172800) AS INTEGER) AS day1,
    CAST(EXISTS (SELECT 1 FROM act x WHERE x.app_id = a.app_id AND x.device_id = a.device_id
                 AND x.network_id = a.network_id AND x.site_id = a.site_id
                 AND x.t - a.at > 172800 AND x.t - a.at <= 259200) AS INTEGER) AS day2,
    CAST(EXISTS (SELECT 1 FROM act x WHERE x.app_id = a.app_id AND x.device_id = a.device_id
                 AND x.network_id = a.network_id AND x.site_id = a.site_id
                 AND x.t - a.at > 259200) AS INTEGER) AS day3_plus
  FROM anchor a
)
SELECT * FROM flags WHERE day1 + day2 + day3_plus > 0
