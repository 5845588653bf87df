-- Install rows and distinct devices per UTC install day and network.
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
SELECT strftime(make_timestamp(t * 1000000), '%Y-%m-%d') AS install_day, network_id,
       count(*) AS install_rows, count(DISTINCT (app_id, device_id)) AS devices
FROM r WHERE inst AND t <> 0 AND t BETWEEN 0 AND 253402300799
GROUP BY ALL
