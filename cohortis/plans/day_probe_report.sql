-- Per day folder, rows breaking each attribution assumption.
SELECT d, count(*) AS n_rows,
  count(*) FILTER (WHERE ios_ifa IS NULL AND android_id IS NULL AND open_udid IS NULL) AS no_device_id,
  count(*) FILTER (WHERE network_id IS NULL) AS organic,
  count(*) FILTER (WHERE network_id IS NULL AND site_id IS NOT NULL) AS site_without_network,
  count(*) FILTER (WHERE network_id IS NOT NULL AND site_id IS NULL) AS network_without_site,
  count(*) FILTER (WHERE event_annotation IS NULL AND (network_id IS NOT NULL OR site_id IS NOT NULL)) AS attribution_off_install
FROM tracking_events GROUP BY d
