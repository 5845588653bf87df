-- Differences between install retention a week before the latest receipt and now.
WITH since AS (SELECT max(received_at) - INTERVAL 168 HOURS AS at FROM tracking_events),
r AS (
  SELECT v.old AS old,
         coalesce(e.app_id, 'NULL') AS app_id,
         coalesce(e.ios_ifa, e.android_id, e.open_udid, 'NULL') AS device_id,
         coalesce(e.network_id, 'NULL') AS network_id, coalesce(e.site_id, 'NULL') AS site_id,
         CAST(CASE WHEN regexp_full_match(trim(e."timestamp", ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(e."timestamp", ' ') AS BIGINT) END AS HUGEINT) AS t,
         coalesce(e.event_annotation = 'install', false) AS inst
  FROM tracking_events e, since, (VALUES (true), (false)) v(old)
  WHERE NOT v.old OR e.received_at < since.at
), anchor AS (
  SELECT * FROM r WHERE inst AND t <> 0
  QUALIFY row_number() OVER (PARTITION BY old, app_id, device_id ORDER BY t DESC, network_id DESC, site_id DESC) = 1
), flags AS (
  SELECT old, app_id, device_id, network_id, site_id,
         CAST(max(CASE WHEN x.t - a.t > 86400 AND x.t - a.t <= 172800 THEN 1 ELSE 0 END) AS INTEGER) AS day1,
         CAST(max(CASE WHEN x.t - a.t > 172800 AND x.t - a.t <= 259200 THEN 1 ELSE 0 END) AS INTEGER) AS day2,
         CAST(max(CASE WHEN x.t - a.t > 259200 THEN 1 ELSE 0 END) AS INTEGER) AS day3_plus
  FROM anchor a JOIN (SELECT * FROM r WHERE NOT inst AND t IS NOT NULL) x USING (old, app_id, device_id, network_id, site_id)
  GROUP BY ALL
  HAVING max(x.t - a.t) > 86400
), o AS (SELECT * FROM flags WHERE old), n AS (SELECT * FROM flags WHERE NOT old)
SELECT CASE WHEN o.old IS NULL THEN 'insert' WHEN n.old IS NULL THEN 'delete' ELSE 'update' END AS change,
       app_id, device_id, coalesce(n.network_id, o.network_id) AS network_id, coalesce(n.site_id, o.site_id) AS site_id,
       coalesce(n.day1, o.day1) AS day1, coalesce(n.day2, o.day2) AS day2, coalesce(n.day3_plus, o.day3_plus) AS day3_plus
FROM o FULL JOIN n USING (app_id, device_id)
WHERE (o.network_id, o.site_id, o.day1, o.day2, o.day3_plus) IS DISTINCT FROM (n.network_id, n.site_id, n.day1, n.day2, n.day3_plus)
