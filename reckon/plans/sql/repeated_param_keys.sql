WITH k AS (
  SELECT event_date, event_name,
         unnest(list_distinct(list_filter(list_transform(event_params, lambda x: x.key), lambda y: y IS NOT NULL))) AS key,
         event_params
  FROM tracker_events
)
SELECT event_date, key, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS purchases
FROM k
WHERE len(list_filter(event_params, lambda x: x.key = k.key)) > 1
GROUP BY event_date, key
