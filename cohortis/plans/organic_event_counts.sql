-- Organic events per day, app and id: each candidate id matched back against the three id columns.
WITH o AS (SELECT * FROM tracking_events WHERE network_id IS NULL),
ids AS (
  SELECT DISTINCT d, app_id, id
  FROM (SELECT d, app_id, unnest([ios_ifa, android_id, open_udid]) AS id FROM o)
  WHERE id IS NOT NULL)
SELECT i.d, i.app_id, i.id, count(*) AS n_events
FROM ids i JOIN o ON o.d = i.d AND o.app_id IS NOT DISTINCT FROM i.app_id
  AND (o.ios_ifa = i.id OR o.android_id = i.id OR o.open_udid = i.id)
GROUP BY i.d, i.app_id, i.id
