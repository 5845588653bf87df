-- Rows that carry the greatest id of any of the three id columns.
WITH ids AS (
  SELECT max(ios_ifa) AS id FROM tracking_events UNION SELECT max(android_id) FROM tracking_events
  UNION SELECT max(open_udid) FROM tracking_events
)
SELECT e.* FROM tracking_events e
WHERE EXISTS (SELECT 1 FROM ids WHERE id = e.ios_ifa OR id = e.android_id OR id = e.open_udid)
