-- Installed devices per network and day against the median of the four weeks before.
WITH r AS (
  SELECT coalesce(app_id, 'NULL') AS app_id,
         coalesce(ios_ifa, android_id, open_udid, 'NULL') AS device_id,
         coalesce(network_id, 'NULL') AS network_id,
         coalesce(site_id, 'NULL') AS site_id,
         CASE WHEN regexp_full_match(trim("timestamp", ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim("timestamp", ' ') AS BIGINT) END AS t,
         coalesce(event_annotation = 'install', false) AS inst
  FROM tracking_events
), n AS (
  SELECT strftime(make_timestamp(t * 1000000), '%Y-%m-%d') AS install_day, network_id, count(DISTINCT (app_id, device_id)) AS devices
  FROM r WHERE inst AND t <> 0 AND t BETWEEN 0 AND 253402300799 GROUP BY ALL
), pair AS (
  SELECT a.network_id, a.install_day, a.devices, b.devices AS earlier
  FROM n a JOIN n b ON a.network_id = b.network_id AND CAST(a.install_day AS DATE) - CAST(b.install_day AS DATE) BETWEEN 1 AND 28
), usual AS (
  SELECT network_id, install_day, median(earlier) AS expected FROM pair GROUP BY ALL HAVING count(*) >= 14
)
SELECT network_id, install_day, devices, expected, greatest(median(abs(earlier - expected)), 1.0) AS spread
FROM pair JOIN usual USING (network_id, install_day)
GROUP BY ALL HAVING devices > expected + 3 * spread
