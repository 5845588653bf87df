-- Latest install per app and device, with the number of candidate installs.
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
SELECT app_id, device_id, t AS install_time, network_id, site_id, installs FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY app_id, device_id) AS installs
  FROM r WHERE inst AND t IS NOT NULL AND t <> 0
  WINDOW w AS (PARTITION BY app_id, device_id ORDER BY t DESC, network_id DESC, site_id DESC))
WHERE rn = 1
