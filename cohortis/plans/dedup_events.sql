-- Earliest received copy of each event; ties broken by folder and day.
SELECT app_id, ios_ifa, android_id, open_udid, network_id, site_id, event_name, event_type,
       event_annotation, "timestamp", received_at, folder, d
FROM (SELECT *, row_number() OVER (
        PARTITION BY app_id, ios_ifa, android_id, open_udid, network_id, site_id,
                     event_name, event_type, event_annotation, "timestamp"
        ORDER BY received_at, folder, d) AS rn
      FROM tracking_events)
WHERE rn = 1
