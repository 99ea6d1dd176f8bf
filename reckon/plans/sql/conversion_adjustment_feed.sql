WITH hits AS (
  SELECT * FROM deliveries WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at ASC NULLS LAST,
          CASE WHEN transport = 'server' THEN 0 ELSE 1 END, transport) = 1
),
sent AS (
  SELECT event_id, list_filter(event_params, lambda x: x.key = 'transaction_id')[1].value.string_value AS transaction_id,
         list_filter(event_params, lambda x: x.key = 'value')[1].value.double_value AS sent_value
  FROM hits WHERE ad_storage = 'granted' AND event_name = 'purchase'
),
latest AS (
  SELECT * FROM order_updates WHERE financial_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
),
settled AS (
  SELECT o.order_id, bool_or(COALESCE(COALESCE(u.financial_status, o.financial_status) IN ('voided', 'refunded', 'cancelled'), false)) AS reversed,
         min(COALESCE(u.total_price, o.total_price)) AS price
  FROM shop_orders o LEFT JOIN latest u ON o.order_id = u.order_id GROUP BY ALL
)
SELECT event_id, transaction_id, CASE WHEN reversed THEN 'retract' ELSE 'restate' END AS action, sent_value,
       CAST(CASE WHEN reversed THEN 0 ELSE price END AS DECIMAL(18, 2)) AS new_value
FROM sent JOIN settled ON transaction_id = order_id
WHERE reversed OR (price IS NOT NULL AND sent_value IS DISTINCT FROM CAST(price AS DOUBLE))
