-- Sessions by comparing every event with the one before it.
WITH r AS (
  SELECT coalesce(app_id, 'NULL') AS app_id,
         coalesce(ios_ifa, android_id, open_udid, 'NULL') AS device_id,
         coalesce(network_id, 'NULL') AS network_id,
         coalesce(site_id, 'NULL') AS site_id,
         CASE WHEN regexp_full_match(trim("timestamp", ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim("timestamp", ' ') AS BIGINT) END AS t,
         coalesce(event_annotation = 'install', false) AS inst
  FROM (SELECT DISTINCT app_id, ios_ifa, android_id, open_udid, network_id, site_id, event_name, event_type,
                        event_annotation, "timestamp" FROM tracking_events)
), g AS (
  SELECT *, CASE WHEN CAST(t AS HUGEINT) - lag(t) OVER w <= 1800 THEN 0 ELSE 1 END AS begins
  FROM r WHERE t IS NOT NULL WINDOW w AS (PARTITION BY app_id, device_id ORDER BY t)
), s AS (
  SELECT *, sum(begins) OVER (PARTITION BY app_id, device_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS n FROM g
)
SELECT app_id, device_id, min(t) AS session_start, max(t) AS session_end, count(*) AS events
FROM s GROUP BY app_id, device_id, n
