-- Rows with a valid event time, plus that time as epoch seconds.
SELECT * FROM (
  SELECT *, CASE WHEN regexp_full_match(trim("timestamp", ' '), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim("timestamp", ' ') AS BIGINT) END AS event_time
  FROM tracking_events)
WHERE event_time IS NOT NULL
