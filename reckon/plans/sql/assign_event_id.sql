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
SELECT transaction_id, event_timestamp_utc,
       'purchase_' || transaction_id || '_' || CAST(epoch_us(event_timestamp_utc) AS VARCHAR) AS event_id
FROM staged
