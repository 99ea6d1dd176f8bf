WITH events AS (SELECT row_number() OVER () AS n, * FROM tracker_events),
states AS (
  SELECT user_id, event_timestamp AS at, bool_and(coalesce(ad_storage = 'granted' AND analytics_storage = 'granted', false)) AS consented
  FROM deliveries GROUP BY user_id, event_timestamp
),
judged AS (
  SELECT e.n, arg_max(s.consented, s.at) AS consented
  FROM events e JOIN states s ON s.user_id = e.user_id AND s.at <= e.event_timestamp GROUP BY e.n
)
SELECT event_date, event_timestamp, event_name, event_params, user_pseudo_id,
       CASE WHEN j.consented THEN user_id END AS user_id,
       property_id, traffic_source, device_category,
       user_id IS NOT NULL AND NOT coalesce(j.consented, false) AS scrubbed
FROM events e LEFT JOIN judged j ON j.n = e.n
