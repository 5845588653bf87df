-- Latest earlier install with another network than the anchor's.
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
    FROM r WHERE inst AND t IS NOT NULL AND t <> 0) WHERE rn = 1)
SELECT app_id, device_id, network_id, install_time, previous_network_id, previous_install_time FROM (
  SELECT a.app_id, a.device_id, a.network_id, a.at AS install_time, r.network_id AS previous_network_id, r.t AS previous_install_time,
    row_number() OVER (PARTITION BY a.app_id, a.device_id ORDER BY r.t DESC, r.network_id DESC) AS n
  FROM anchor a JOIN r ON r.app_id = a.app_id AND r.device_id = a.device_id
  WHERE r.inst AND r.t <> 0 AND r.t < a.at AND r.network_id <> a.network_id) WHERE n = 1
