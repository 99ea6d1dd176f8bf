WITH e AS (
  SELECT e.event_date, e.event_timestamp, e.property_id, w.time_zone,
         make_timestamp(e.event_timestamp) AS event_timestamp_utc,
         CASE WHEN w.time_zone IS NOT NULL THEN timezone(w.time_zone, make_timestamp(e.event_timestamp)) END AS later
  FROM tracker_events e LEFT JOIN web_properties w ON e.property_id = w.property_id
)
SELECT event_date, event_timestamp, property_id, time_zone, event_timestamp_utc,
       -- A repeated wall time takes the earlier of its two instants.
       CAST(CASE WHEN time_zone IS NOT NULL AND timezone(time_zone, later - INTERVAL 1 HOUR) = event_timestamp_utc
                 THEN later - INTERVAL 1 HOUR ELSE later END AT TIME ZONE 'UTC' AS TIMESTAMP) AS local_as_utc
FROM e
