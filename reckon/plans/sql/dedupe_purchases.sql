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
deduped AS (
  SELECT transaction_id, ga4_revenue, event_date, event_timestamp_utc, session_source, session_medium, utm_source, utm_medium, utm_campaign
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY event_timestamp_utc ASC NULLS LAST,
          ga4_revenue ASC NULLS FIRST, event_date ASC NULLS FIRST, session_source ASC NULLS FIRST, session_medium ASC NULLS FIRST,
          utm_source ASC NULLS FIRST, utm_medium ASC NULLS FIRST, utm_campaign ASC NULLS FIRST) AS rn FROM staged)
  WHERE rn = 1
)
SELECT * FROM deduped
