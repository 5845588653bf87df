-- Product-limit estimate from one row per device, at-risk counts by comparing days.
WITH r AS (
  SELECT coalesce(app_id, 'NULL') AS app_id,
         coalesce(ios_ifa, android_id, open_udid, 'NULL') AS device_id,
         coalesce(network_id, 'NULL') AS network_id,
         coalesce(site_id, 'NULL') AS site_id,
         CASE WHEN regexp_full_match(trim("timestamp", ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim("timestamp", ' ') AS BIGINT) END AS t,
         coalesce(event_annotation = 'install', false) AS inst
  FROM tracking_events
), log_end AS (
  SELECT CAST(floor(epoch_us(max(received_at)) / 1000000) AS BIGINT) AS e FROM tracking_events
), anchor AS (
  SELECT app_id, device_id, t AS installed, network_id, site_id FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id, device_id ORDER BY t DESC, network_id DESC, site_id DESC) AS rn
    FROM r WHERE inst AND t IS NOT NULL AND t <> 0) WHERE rn = 1
), device AS (
  SELECT a.network_id, CAST(a.installed AS HUGEINT) AS installed, CAST(greatest(a.installed, coalesce((
    SELECT max(t) FROM r WHERE NOT inst AND t <= e AND r.app_id = a.app_id AND r.device_id = a.device_id
      AND r.network_id = a.network_id AND r.site_id = a.site_id), a.installed)) AS HUGEINT) AS seen, e
  FROM anchor a, log_end WHERE a.installed <= e
), day AS (
  SELECT network_id, CAST((seen - installed) // 86400 AS BIGINT) AS day, count(*) AS n, count(*) FILTER (WHERE e - seen > 604800) AS lost
  FROM device GROUP BY ALL
), risk AS (
  SELECT network_id, day, CAST((SELECT sum(n) FROM day o WHERE o.network_id = d.network_id AND o.day >= d.day) AS BIGINT) AS at_risk, lost
  FROM day d
)
SELECT *, (SELECT product(1 - o.lost / o.at_risk) FROM risk o WHERE o.network_id = r.network_id AND o.day <= r.day) AS still_active
FROM risk r
