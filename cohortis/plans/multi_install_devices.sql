-- Devices with installs at two or more distinct times.
WITH r AS (
  SELECT coalesce(app_id, 'NULL') AS app_id,
         coalesce(ios_ifa, android_id, open_udid, 'NULL') AS device_id,
         coalesce(network_id, 'NULL') AS network_id,
         coalesce(site_id, 'NULL') AS site_id,
         CASE WHEN regexp_full_match(trim("timestamp", ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim("timestamp", ' ') AS BIGINT) END AS t,
         coalesce(event_annotation = 'install', false) AS inst
  FROM tracking_events
)
SELECT app_id, device_id, count(DISTINCT t) AS installs, count(DISTINCT network_id) AS networks,
       min(t) AS first_install, max(t) AS last_install
FROM r WHERE inst AND t IS NOT NULL AND t <> 0
GROUP BY app_id, device_id HAVING count(DISTINCT t) >= 2
