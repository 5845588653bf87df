-- Per app, the five non-organic networks with the most retained installs.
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
    FROM r WHERE inst AND t IS NOT NULL AND t <> 0) WHERE rn = 1), act AS (
  SELECT app_id, device_id, network_id, site_id, CAST(t AS HUGEINT) AS t
  FROM r WHERE NOT inst AND t IS NOT NULL
), retained AS (
  SELECT DISTINCT a.app_id, a.device_id, a.network_id
  FROM anchor a JOIN act x USING (app_id, device_id, network_id, site_id)
  WHERE x.t - a.at > 86400
), ranked AS (
  SELECT app_id, network_id, count(*) AS retained_devices,
         CAST(row_number() OVER (PARTITION BY app_id ORDER BY count(*) DESC, network_id) AS INTEGER) AS rank
  FROM retained WHERE network_id <> 'NULL' GROUP BY app_id, network_id)
SELECT app_id, rank, network_id, retained_devices FROM ranked WHERE rank <= 5
