-- Annotations equal to install only after trimming and lower-casing.
SELECT event_annotation, count(*) AS rows,
       count(DISTINCT (coalesce(app_id, 'NULL'), coalesce(ios_ifa, android_id, open_udid, 'NULL'))) AS devices
FROM tracking_events
WHERE event_annotation IS NOT NULL AND event_annotation <> 'install'
  AND lower(regexp_replace(event_annotation, '^\s+|\s+$', '', 'g')) = 'install'
GROUP BY event_annotation
