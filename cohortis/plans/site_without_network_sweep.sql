-- Sites without a network per day over the 30 days ending at the latest day folder.
WITH bounds AS (
  SELECT max(d) AS last, strftime(CAST(max(d) AS DATE) - INTERVAL 29 DAY, '%Y-%m-%d') AS first
  FROM tracking_events)
SELECT d, count(*) AS n_rows,
       count(*) FILTER (WHERE network_id IS NULL AND site_id IS NOT NULL) AS violations
FROM tracking_events, bounds WHERE d >= bounds.first AND d <= bounds.last GROUP BY d
