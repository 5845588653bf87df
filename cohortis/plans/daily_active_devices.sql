-- Distinct devices per app and UTC event day.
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
SELECT app_id, strftime(make_timestamp(t * 1000000), '%Y-%m-%d') AS day,
       count(DISTINCT device_id) AS active_devices
FROM r WHERE t BETWEEN 0 AND 253402300799
GROUP BY ALL
