-- Rows per day folder and whole days between the folder day and the event's UTC day.
WITH p AS (
  SELECT d, CASE WHEN regexp_full_match(trim("timestamp", ' '), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim("timestamp", ' ') AS BIGINT) END AS t
  FROM tracking_events)
SELECT d, CAST(CAST(d AS DATE) - CAST(make_timestamp(t * 1000000) AS DATE) AS INTEGER) AS lag_days,
       count(*) AS rows
FROM p WHERE t BETWEEN 0 AND 253402300799 GROUP BY ALL
