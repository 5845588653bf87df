-- Events of the peak day folder with no device id at all.
WITH day AS (SELECT d FROM tracking_events GROUP BY d ORDER BY count(*) DESC, d DESC LIMIT 1)
SELECT e.* FROM tracking_events e, day
WHERE e.d = day.d AND e.ios_ifa IS NULL AND e.android_id IS NULL AND e.open_udid IS NULL
