-- The anchor as known at each time an install was received, then runs of equal anchors.
WITH r AS (
  SELECT coalesce(app_id, 'NULL') AS app_id,
         coalesce(ios_ifa, android_id, open_udid, 'NULL') AS device_id,
         coalesce(network_id, 'NULL') AS network_id,
         coalesce(site_id, 'NULL') AS site_id,
         CASE WHEN regexp_full_match(trim("timestamp", ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim("timestamp", ' ') AS BIGINT) END AS t,
         coalesce(event_annotation = 'install', false) AS inst, received_at
  FROM tracking_events
), k AS (
  SELECT app_id, device_id, received_at, max(ROW(t, network_id, site_id)) AS best
  FROM r WHERE inst AND t IS NOT NULL AND t <> 0 GROUP BY ALL
), known AS (
  SELECT *, max(best) OVER (PARTITION BY app_id, device_id ORDER BY received_at ROWS UNBOUNDED PRECEDING) AS credit FROM k
), spans AS (
  SELECT app_id, device_id, credit, min(received_at) AS known_from FROM known GROUP BY ALL
)
SELECT app_id, device_id, known_from, lead(known_from) OVER (PARTITION BY app_id, device_id ORDER BY known_from) AS known_to,
       credit[1] AS install_time, credit[2] AS network_id, credit[3] AS site_id
FROM spans
