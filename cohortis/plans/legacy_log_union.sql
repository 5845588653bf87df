-- Both record versions in the current columns; legacy rows lack site, receipt time and folder.
SELECT app_id, ios_ifa, android_id, open_udid, network_id, site_id, event_name, event_type,
       event_annotation, "timestamp", received_at, folder, d FROM tracking_events
UNION ALL
SELECT app_id, ios_ifa, android_id, open_udid, network_id, NULL, event_name, event_type,
       event_annotation, "timestamp", NULL, NULL, d FROM tracking_legacy
