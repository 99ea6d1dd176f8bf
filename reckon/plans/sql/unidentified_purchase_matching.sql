WITH bought AS (
  SELECT *, list_filter(event_params, lambda x: x.key = 'transaction_id')[1].value.string_value AS id,
         list_filter(event_params, lambda x: x.key = 'value')[1].value AS amount
  FROM tracker_events WHERE event_name = 'purchase'
),
purchases AS (
  SELECT DISTINCT property_id, user_pseudo_id, event_timestamp,
         coalesce(amount.int_value::DECIMAL(18,2), try_cast(amount.double_value AS DECIMAL(18,2))) AS tracked_revenue
  FROM bought b
  WHERE (id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = b.id)) AND tracked_revenue IS NOT NULL
),
lost AS (
  SELECT order_id, property_id, total_price,
         CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN epoch_us(try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')) END AS created
  FROM shop_orders o WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.id = o.order_id)
),
pairs AS (
  SELECT DISTINCT order_id, p.property_id, user_pseudo_id, event_timestamp, tracked_revenue
  FROM purchases p JOIN lost o ON o.property_id = p.property_id
   AND abs(created - event_timestamp) < 301000000 AND abs(total_price - tracked_revenue) < 1
)
SELECT * FROM pairs
QUALIFY count(*) OVER (PARTITION BY order_id) = 1
    AND count(*) OVER (PARTITION BY property_id, user_pseudo_id, event_timestamp, tracked_revenue) = 1
