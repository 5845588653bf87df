-- Ids carried in rows of at least three distinct apps.
WITH ids AS (
  SELECT DISTINCT id FROM (SELECT unnest([ios_ifa, android_id, open_udid]) AS id FROM tracking_events)
  WHERE id IS NOT NULL)
SELECT i.id, count(DISTINCT e.app_id) AS apps, count(*) AS rows
FROM ids i JOIN tracking_events e ON e.ios_ifa = i.id OR e.android_id = i.id OR e.open_udid = i.id
GROUP BY i.id HAVING count(DISTINCT e.app_id) >= 3
