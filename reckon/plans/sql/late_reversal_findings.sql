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
win AS (
  SELECT order_id AS uid, financial_status AS ustatus, total_price AS uprice, updated_at AS last_updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) AS rn
        FROM order_updates WHERE financial_status IS NOT NULL)
  WHERE rn = 1
), upserted AS (
  SELECT o.order_id, o.order_name, o.property_id,
         CASE WHEN w.uid IS NOT NULL AND w.uprice IS NOT NULL THEN w.uprice ELSE o.total_price END AS total_price,
         o.currency,
         CASE WHEN w.uid IS NOT NULL THEN w.ustatus ELSE o.financial_status END AS financial_status,
         o.created_at, o.source_name, o.landing_site, w.last_updated_at,
         o.financial_status AS original_status
  FROM shop_orders o LEFT JOIN win w ON o.order_id = w.uid
),
ledger AS (
  SELECT order_id, total_price, financial_status, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS created_at_utc, original_status, last_updated_at
  FROM upserted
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
           l.financial_status, l.original_status, l.last_updated_at
    FROM staged p FULL OUTER JOIN ledger l ON p.transaction_id = l.order_id
  )
)
SELECT ga4_transaction_id, event_timestamp_utc AS ga4_event_timestamp_utc, ga4_revenue,
       original_status, financial_status AS new_status, CAST(last_updated_at AS TIMESTAMP) AS reversed_at,
       CAST(trunc((epoch_us(CAST(last_updated_at AS TIMESTAMP)) - epoch_us(event_timestamp_utc)) / 86400000000.0) AS INTEGER) AS days_after
FROM joined
WHERE join_bucket = 'both' AND NOT COALESCE(original_status IN ('voided', 'refunded', 'cancelled'), false)
  AND financial_status IN ('voided', 'refunded', 'cancelled')
