-- Per anchored device, activity rows, rows matching the anchor, and untagged rows.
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
SELECT a.app_id, a.device_id, a.network_id, a.site_id,
  count(x.t) AS activity_rows,
  count(x.t) FILTER (WHERE x.network_id = a.network_id AND x.site_id = a.site_id) AS matched_rows,
  count(x.t) FILTER (WHERE x.network_id = 'NULL' AND x.site_id = 'NULL') AS untagged_rows
FROM anchor a LEFT JOIN r x ON x.app_id = a.app_id AND x.device_id = a.device_id
  AND NOT x.inst AND x.t IS NOT NULL
GROUP BY a.app_id, a.device_id, a.network_id, a.site_id
