WITH tagged AS (
  SELECT *, list_filter(event_params, lambda x: x.key = 'utm_source')[1].value.string_value AS utm_source,
         list_filter(event_params, lambda x: x.key = 'utm_medium')[1].value.string_value AS utm_medium,
         list_filter(event_params, lambda x: x.key = 'utm_campaign')[1].value.string_value AS utm_campaign
  FROM tracker_events
),
purchases AS (
  SELECT row_number() OVER () AS n, list_filter(event_params, lambda x: x.key = 'transaction_id')[1].value.string_value AS transaction_id,
         list_filter(event_params, lambda x: x.key = 'value')[1].value.int_value AS ga4_revenue, *
  FROM tagged WHERE event_name = 'purchase'
),
touches AS (
  SELECT DISTINCT user_pseudo_id, event_timestamp AS at, utm_source, utm_medium, utm_campaign
  FROM tagged WHERE utm_source NOT IN ('', '(not set)')
),
found AS (
  SELECT p.n, t.* FROM purchases p JOIN touches t ON t.user_pseudo_id = p.user_pseudo_id AND t.at < p.event_timestamp
  WHERE p.utm_source IS NULL OR p.utm_source = '(not set)'
  QUALIFY row_number() OVER (PARTITION BY p.n ORDER BY t.at DESC, t.utm_source NULLS FIRST, t.utm_medium NULLS FIRST, t.utm_campaign NULLS FIRST) = 1
)
SELECT transaction_id, ga4_revenue, event_date, make_timestamp(event_timestamp) AS event_timestamp_utc,
       traffic_source.source AS session_source, traffic_source.medium AS session_medium,
       CASE WHEN f.n IS NULL THEN p.utm_source ELSE f.utm_source END AS utm_source,
       CASE WHEN f.n IS NULL THEN p.utm_medium ELSE f.utm_medium END AS utm_medium,
       CASE WHEN f.n IS NULL THEN p.utm_campaign ELSE f.utm_campaign END AS utm_campaign,
       make_timestamp(f.at) AS recovered_from
FROM purchases p LEFT JOIN found f ON p.n = f.n
WHERE transaction_id IS NOT NULL
