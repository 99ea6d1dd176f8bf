WITH purchases AS (
  SELECT list_filter(event_params, lambda x: x.key = 'transaction_id')[1].value.string_value AS transaction_id,
         list_filter(event_params, lambda x: x.key = 'value')[1].value.int_value AS revenue,
         list_filter(event_params, lambda x: x.key = 'currency')[1].value.string_value AS currency,
         CAST(make_timestamp(event_timestamp) AS DATE) AS day,
         list_filter(event_params, lambda x: x.key = 'utm_source')[1].value.string_value AS utm_source,
         list_filter(event_params, lambda x: x.key = 'utm_medium')[1].value.string_value AS utm_medium,
         list_filter(event_params, lambda x: x.key = 'utm_campaign')[1].value.string_value AS utm_campaign
  FROM tracker_events WHERE event_name = 'purchase'
),
labelled AS (
  SELECT p.*, COALESCE(o.financial_status IN ('voided', 'refunded', 'cancelled'), false) AS reversed,
         p.transaction_id IS NULL OR o.order_id IS NOT NULL AS has_order
  FROM (SELECT * FROM purchases WHERE transaction_id IS NOT NULL) p
  FULL OUTER JOIN shop_orders o ON p.transaction_id = o.order_id
  WHERE p.transaction_id IS NOT NULL OR o.order_id IS NULL
),
rates AS (SELECT currency, day, max(rate_to_usd) AS rate FROM exchange_rates GROUP BY ALL),
-- Orders without an id have neither side's key: they count as verified, whatever their status.
converted AS (
  SELECT l.*, l.transaction_id IS NOT NULL AND reversed AS phantom, r.rate,
         CAST(l.revenue AS DECIMAL(18, 0)) * r.rate AS usd
  FROM labelled l ASOF LEFT JOIN rates r ON l.currency = r.currency AND l.day >= r.day
),
totals AS (
  SELECT COALESCE(utm_source, 'direct') AS source, COALESCE(utm_medium, 'none') AS medium, COALESCE(utm_campaign, 'not set') AS campaign,
         count(revenue) AS conversions, COALESCE(sum(usd), 0) AS usd, count(*) FILTER (WHERE has_order AND NOT phantom) AS verified,
         COALESCE(sum(usd) FILTER (WHERE phantom), 0) AS leak, count(revenue) FILTER (WHERE rate IS NULL) AS unconverted
  FROM converted GROUP BY ALL
)
SELECT source, medium, campaign, conversions AS ga4_reported_conversions, CAST(round(usd, 2) AS DOUBLE) AS reported_revenue_usd,
       verified AS true_conversions, CAST(round(leak, 2) AS DOUBLE) AS phantom_leak_usd,
       CASE WHEN usd <> 0 THEN sign(leak) * sign(usd) * CAST((20000 * CAST(abs(leak) * 100000000 AS HUGEINT) + CAST(abs(usd) * 100000000 AS HUGEINT))
            // (2 * CAST(abs(usd) * 100000000 AS HUGEINT)) AS DOUBLE) / 100.0 END AS over_attribution_error_pct,
       unconverted
FROM totals WHERE round(usd, 2) > 0 OR unconverted > 0
