-- Each activity row with the greatest install not after it, found by an as-of join on distinct installs.
WITH r AS (
  SELECT coalesce(app_id, 'NULL') AS app_id,
         coalesce(ios_ifa, android_id, open_udid, 'NULL') AS device_id,
         coalesce(network_id, 'NULL') AS network_id,
         coalesce(site_id, 'NULL') AS site_id,
         CASE WHEN regexp_full_match(trim("timestamp", ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim("timestamp", ' ') AS BIGINT) END AS t,
         coalesce(event_annotation = 'install', false) AS inst, event_name, event_annotation
  FROM tracking_events
), i AS (
  SELECT app_id, device_id, t, network_id, site_id FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id, device_id, t ORDER BY network_id DESC, site_id DESC) AS rn
    FROM r WHERE inst AND t IS NOT NULL AND t <> 0) WHERE rn = 1
)
SELECT a.app_id, a.device_id, a.event_name, a.event_annotation, a.t AS event_time, i.t AS install_time, i.network_id, i.site_id
FROM (SELECT * FROM r WHERE NOT inst AND t IS NOT NULL) a
ASOF LEFT JOIN i ON a.app_id = i.app_id AND a.device_id = i.device_id AND a.t >= i.t
