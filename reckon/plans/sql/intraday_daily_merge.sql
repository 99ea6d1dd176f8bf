WITH events AS (
  SELECT event_name, event_params, event_date, event_timestamp, traffic_source, false AS provisional FROM tracker_events
  UNION ALL
  SELECT event_name, event_params, event_date, event_timestamp, traffic_source, true AS provisional FROM deliveries
), lifted AS (
  SELECT *,
         list_filter(event_params, lambda x: x.key = 'transaction_id')[1].value.string_value AS id,
         list_filter(event_params, lambda x: x.key = 'value')[1].value AS amount
  FROM events
  WHERE event_name = 'purchase'
), staged AS (
  SELECT trim(id, ' ') AS transaction_id,
         make_timestamp(event_timestamp) AS event_timestamp_utc,
         event_date,
         amount.int_value AS ga4_revenue,
         coalesce(CAST(amount.int_value AS DOUBLE), amount.double_value) AS revenue,
         traffic_source.source AS session_source,
         traffic_source.medium AS session_medium,
         list_filter(event_params, lambda x: x.key = 'utm_source')[1].value.string_value AS utm_source,
         list_filter(event_params, lambda x: x.key = 'utm_medium')[1].value.string_value AS utm_medium,
         list_filter(event_params, lambda x: x.key = 'utm_campaign')[1].value.string_value AS utm_campaign,
         provisional
  FROM lifted
  WHERE id IS NOT NULL
)
SELECT * FROM staged
QUALIFY row_number() OVER (
  PARTITION BY transaction_id, event_timestamp_utc
  ORDER BY provisional, event_date NULLS FIRST, ga4_revenue NULLS FIRST, revenue NULLS FIRST, session_source NULLS FIRST,
           session_medium NULLS FIRST, utm_source NULLS FIRST, utm_medium NULLS FIRST, utm_campaign NULLS FIRST
) = 1
