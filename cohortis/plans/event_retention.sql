-- Repeat-event retention: offsets from each group's first valid time, packed as a mask.
WITH r AS (
  SELECT coalesce(app_id, 'NULL') AS app_id, coalesce(network_id, 'NULL') AS network_id,
         coalesce(ios_ifa, android_id, open_udid, 'NULL') AS device_id,
         coalesce(event_name, 'NULL') AS event_name, coalesce(event_type, 'NULL') AS event_type,
         coalesce(event_annotation, 'NULL') AS event_annotation,
         CAST(CASE WHEN regexp_full_match(trim("timestamp", ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim("timestamp", ' ') AS BIGINT) END AS HUGEINT) AS t
  FROM tracking_events
), x AS (
  SELECT *, t - min(t) OVER (PARTITION BY app_id, network_id, device_id, event_name, event_type, event_annotation) AS off
  FROM r)
SELECT app_id, network_id, device_id, event_name, event_type, event_annotation,
  CAST(4 * max(CASE WHEN off > 86400 AND off <= 172800 THEN 1 ELSE 0 END)
     + 2 * max(CASE WHEN off > 172800 AND off <= 259200 THEN 1 ELSE 0 END)
     + max(CASE WHEN off > 259200 THEN 1 ELSE 0 END) AS INTEGER) AS retention_mask
FROM x GROUP BY ALL
