-- Install retention with the device id replaced by the component of the row's ids.
WITH RECURSIVE src AS (
  SELECT ios_ifa, android_id, open_udid FROM tracking_events
  UNION ALL SELECT ios_ifa, android_id, open_udid FROM tracking_legacy
), norm AS (
  SELECT list_filter([upper(trim(ios_ifa, ' ')), upper(trim(android_id, ' ')), upper(trim(open_udid, ' '))],
                     lambda x: x IS NOT NULL AND x <> '' AND NOT regexp_full_match(x, '[0-]+')) AS ids
  FROM src
), edges AS (
  SELECT DISTINCT a AS src, b AS dst FROM (SELECT unnest(ids) AS a, ids FROM norm), unnest(ids) AS u(b)
), walk(id, reach) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT w.id, e.dst FROM walk w JOIN edges e ON e.src = w.reach
), graph AS (
  SELECT id, min(reach) AS component_id, count(DISTINCT reach) AS component_size FROM walk GROUP BY id
), r AS (
  SELECT coalesce(e.app_id, 'NULL') AS app_id,
         coalesce(g.component_id, 'NULL') AS device_id,
         coalesce(e.network_id, 'NULL') AS network_id,
         coalesce(e.site_id, 'NULL') AS site_id,
         CASE WHEN regexp_full_match(trim(e."timestamp", ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(e."timestamp", ' ') AS BIGINT) END AS t,
         coalesce(e.event_annotation = 'install', false) AS inst
  FROM tracking_events e LEFT JOIN graph g ON g.id = list_filter(
      [upper(trim(e.ios_ifa, ' ')), upper(trim(e.android_id, ' ')), upper(trim(e.open_udid, ' '))],
      lambda x: x IS NOT NULL AND x <> '' AND NOT regexp_full_match(x, '[0-]+'))[1]
), anchor AS (
  SELECT app_id, device_id, t AS at, network_id, site_id FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id, device_id
                                 ORDER BY t DESC, network_id DESC, site_id DESC) AS rn
    FROM r WHERE inst AND t IS NOT NULL AND t <> 0) WHERE rn = 1
), act AS (
  SELECT app_id, device_id, network_id, site_id, CAST(t AS HUGEINT) AS t
  FROM r WHERE NOT inst AND t IS NOT NULL
), flags AS (
  SELECT a.app_id, a.device_id, a.network_id, a.site_id,
    CAST(EXISTS (SELECT 1 FROM act x WHERE x.app_id = a.app_id AND x.device_id = a.device_id
                 AND x.network_id = a.network_id AND x.site_id = a.site_id
                 AND x.t - a.at > 86400 AND x.t - a.at <= 172800) AS INTEGER) AS day1,
    CAST(EXISTS (SELECT 1 FROM act x WHERE x.app_id = a.app_id AND x.device_id = a.device_id
                 AND x.network_id = a.network_id AND x.site_id = a.site_id
                 AND x.t - a.at > 172800 AND x.t - a.at <= 259200) AS INTEGER) AS day2,
    CAST(EXISTS (SELECT 1 FROM act x WHERE x.app_id = a.app_id AND x.device_id = a.device_id
                 AND x.network_id = a.network_id AND x.site_id = a.site_id
                 AND x.t - a.at > 259200) AS INTEGER) AS day3_plus
  FROM anchor a
)
SELECT * FROM flags WHERE day1 + day2 + day3_plus > 0
