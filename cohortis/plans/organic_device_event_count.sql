-- Organic events of the busiest organic (app, id) on the peak day folder.
WITH day AS (SELECT d FROM tracking_events GROUP BY d ORDER BY count(*) DESC, d DESC LIMIT 1),
o AS (SELECT e.* FROM tracking_events e, day WHERE e.d = day.d AND e.network_id IS NULL),
ids AS (
  SELECT DISTINCT app_id, id
  FROM (SELECT app_id, unnest([ios_ifa, android_id, open_udid]) AS id FROM o)
  WHERE id IS NOT NULL AND app_id IS NOT NULL),
top AS (
  SELECT i.app_id, i.id, count(*) AS n
  FROM ids i JOIN o ON o.app_id = i.app_id
    AND (o.ios_ifa = i.id OR o.android_id = i.id OR o.open_udid = i.id)
  GROUP BY i.app_id, i.id ORDER BY n DESC, i.app_id, i.id LIMIT 1)
SELECT count(o.app_id) AS n_events
FROM top LEFT JOIN o ON o.app_id = top.app_id
  AND (o.ios_ifa = top.id OR o.android_id = top.id OR o.open_udid = top.id)
