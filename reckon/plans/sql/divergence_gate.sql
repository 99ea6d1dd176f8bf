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
)
SELECT e AS events, o AS orders, CASE WHEN (o) <> 0 THEN CAST(CASE WHEN ((abs(e - o)) < 0) <> ((o) < 0) THEN -1 ELSE 1 END * ((2 * (abs(CAST(abs(e - o) AS HUGEINT)) * 10000) + abs(CAST(o AS HUGEINT))) // (2 * abs(CAST(o AS HUGEINT)))) AS DOUBLE) / 100.0 END AS divergence_pct,
       CASE WHEN o = 0 THEN e > 0 ELSE 100 * abs(e - o) > 2 * o END AS alert,
       NOT (CASE WHEN o = 0 THEN e > 0 ELSE 100 * abs(e - o) > 2 * o END) AS publishable
FROM (SELECT CAST((SELECT COUNT(*) FROM staged) AS BIGINT) AS e,
             CAST((SELECT COUNT(*) FROM shop_orders WHERE order_id IS NOT NULL) AS BIGINT) AS o)
