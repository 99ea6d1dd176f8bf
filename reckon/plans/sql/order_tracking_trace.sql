WITH hits AS (
  SELECT list_filter(event_params, lambda x: x.key = 'transaction_id')[1].value.string_value AS id, transport
  FROM deliveries WHERE event_name = 'purchase'
),
staged AS (
  SELECT list_filter(event_params, lambda x: x.key = 'transaction_id')[1].value.string_value AS id
  FROM tracker_events WHERE event_name = 'purchase'
),
flags AS (
  SELECT order_id,
         EXISTS (SELECT 1 FROM hits WHERE id = order_id AND transport = 'browser') AS browser_copy,
         EXISTS (SELECT 1 FROM hits WHERE id = order_id AND transport = 'server') AS server_copy,
         EXISTS (SELECT 1 FROM staged WHERE id = order_id) AS in_analytics
  FROM (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL)
)
SELECT *, CASE WHEN in_analytics THEN NULL WHEN browser_copy OR server_copy THEN 'export' ELSE 'collection' END AS lost_at
FROM flags
