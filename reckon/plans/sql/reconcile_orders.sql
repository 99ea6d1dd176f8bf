WITH staged AS (
  SELECT * FROM (
    SELECT list_filter(event_params, lambda x: x.key = 'transaction_id')[1].value.string_value AS transaction_id,
           list_filter(event_params, lambda x: x.key = 'value')[1].value.int_value AS ga4_revenue,
           event_date,
           make_timestamp(event_timestamp) AS event_timestamp_utc,
           traffic_source.source AS session_source,
           traffic_source.medium AS session_medium,
           list_filter(event_params, lambda x: x.key = 'utm_source')[1].value.string_value AS utm_source,
           list_filter(event_params, lambda x: x.key = 'utm_medium')[1].value.string_value AS utm_medium,
           list_filter(event_params, lambda x: x.key = 'utm_campaign')[1].value.string_value AS utm_campaign
    FROM tracker_events
    WHERE event_name = 'purchase'
  ) WHERE transaction_id IS NOT NULL
),
ledger AS (
  SELECT order_id, total_price, financial_status, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS created_at_utc
  FROM shop_orders
),
joined AS (
  SELECT *, CASE WHEN ga4_transaction_id IS NOT NULL AND shopify_order_id IS NOT NULL THEN 'both'
              WHEN ga4_transaction_id IS NOT NULL THEN 'ga4_only'
              WHEN shopify_order_id IS NOT NULL THEN 'shopify_only'
              ELSE 'neither' END AS join_bucket FROM (
    SELECT p.transaction_id AS ga4_transaction_id, l.order_id AS shopify_order_id,
           p.event_timestamp_utc, l.created_at_utc AS shopify_created_at_utc,
           p.ga4_revenue, l.total_price AS shopify_total_price,
           p.session_source, p.session_medium, p.utm_source, p.utm_medium, p.utm_campaign,
           l.financial_status
    FROM staged p FULL OUTER JOIN ledger l ON p.transaction_id = l.order_id
  )
)
SELECT ga4_transaction_id, shopify_order_id, event_timestamp_utc, shopify_created_at_utc, ga4_revenue, shopify_total_price, session_source, session_medium, utm_source, utm_medium, utm_campaign, financial_status, join_bucket FROM joined
