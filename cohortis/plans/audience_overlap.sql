-- Devices that each two networks share, counted exactly.
WITH r AS (
  SELECT DISTINCT coalesce(network_id, 'NULL') AS network_id,
         coalesce(ios_ifa, android_id, open_udid, 'NULL') AS device_id
  FROM tracking_events
), n AS (
  SELECT network_id, count(*) AS devices FROM r GROUP BY network_id
), both_of AS (
  SELECT a.network_id AS network_a, b.network_id AS network_b, count(*) AS shared
  FROM r a JOIN r b ON a.device_id = b.device_id AND a.network_id < b.network_id
  GROUP BY ALL
)
SELECT a.network_id AS network_a, b.network_id AS network_b,
       CAST(coalesce(shared, 0) AS DOUBLE) AS shared_est,
       CAST(a.devices + b.devices - coalesce(shared, 0) AS DOUBLE) AS either_est
FROM n a JOIN n b ON a.network_id < b.network_id
LEFT JOIN both_of ON network_a = a.network_id AND network_b = b.network_id
