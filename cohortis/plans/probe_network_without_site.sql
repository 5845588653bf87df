-- Events of the peak day folder with a network but no site.
WITH day AS (SELECT d FROM tracking_events GROUP BY d ORDER BY count(*) DESC, d DESC LIMIT 1)
SELECT e.* FROM tracking_events e, day
WHERE e.d = day.d AND e.network_id IS NOT NULL AND e.site_id IS NULL
