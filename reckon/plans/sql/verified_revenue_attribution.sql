WITH win AS (
  SELECT order_id AS uid, financial_status AS ustatus, total_price AS uprice
  FROM order_updates WHERE financial_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
),
ledger AS (
  SELECT order_id, currency, coalesce(uprice, total_price) AS price,
         CASE WHEN uid IS NOT NULL THEN ustatus ELSE financial_status END AS status
  FROM shop_orders LEFT JOIN win ON order_id = uid
),
tagged AS (
  SELECT *, list_filter(event_params, lambda x: x.key = 'transaction_id')[1].value.string_value AS id,
         list_filter(event_params, lambda x: x.key = 'utm_source')[1].value.string_value AS source,
         coalesce(list_filter(event_params, lambda x: x.key = 'utm_medium')[1].value.string_value, 'none') AS medium,
         coalesce(list_filter(event_params, lambda x: x.key = 'utm_campaign')[1].value.string_value, 'not set') AS campaign
  FROM tracker_events
),
buyers AS (
  SELECT id, user_pseudo_id AS visitor, event_timestamp AS bought_at FROM tagged
  WHERE event_name = 'purchase' AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_timestamp, user_pseudo_id) = 1
),
verified AS (
  SELECT order_id, visitor, bought_at, price, currency
  FROM ledger JOIN buyers ON id = order_id
  WHERE price IS NOT NULL
    AND order_id NOT IN (SELECT order_id FROM ledger WHERE order_id IS NOT NULL AND status IN ('voided', 'refunded', 'cancelled'))
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY price, currency) = 1
),
touches AS (
  SELECT DISTINCT user_pseudo_id AS visitor, event_timestamp AS touched_at, source, medium, campaign
  FROM tagged WHERE source NOT IN ('', '(not set)')
),
touched AS (
  SELECT v.order_id, v.price, v.currency, coalesce(touched_at, 0) AS touched_at,
         coalesce(source, 'direct') AS source, coalesce(medium, 'none') AS medium, coalesce(campaign, 'not set') AS campaign
  FROM verified v LEFT JOIN touches t ON t.visitor = v.visitor AND t.touched_at <= v.bought_at
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS n,
         row_number() OVER (PARTITION BY order_id ORDER BY touched_at, source, medium, campaign) AS from_first,
         row_number() OVER (PARTITION BY order_id ORDER BY touched_at DESC, source, medium, campaign) AS from_last
  FROM touched
)
SELECT source, medium, campaign, currency, count(DISTINCT order_id) AS orders,
       sum(CASE WHEN from_first = 1 THEN price ELSE 0 END)::DECIMAL(28,2) AS first_touch_revenue,
       sum(CASE WHEN from_last = 1 THEN price ELSE 0 END)::DECIMAL(28,2) AS last_touch_revenue,
       round(sum(price::DOUBLE / n), 9) AS shared_revenue
FROM ranked GROUP BY source, medium, campaign, currency
