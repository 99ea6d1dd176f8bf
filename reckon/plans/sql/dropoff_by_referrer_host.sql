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
           list_filter(event_params, lambda x: x.key = 'utm_campaign')[1].value.string_value AS utm_campaign,
           list_filter(event_params, lambda x: x.key = 'page_referrer')[1].value.string_value AS page_referrer
    FROM tracker_events
    WHERE event_name = 'purchase'
  ) WHERE transaction_id IS NOT NULL
)
, dropped AS (
  SELECT *, 'google.com' AS matched_domain FROM staged
  WHERE session_source = '(direct)' AND contains(page_referrer, 'google.com')
)
SELECT CASE WHEN regexp_matches(page_referrer, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)([^?#]*)') AND regexp_extract(regexp_extract(page_referrer, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)([^?#]*)', 1), '^(?:.*@)?(\[[^\]]*\]|[^:]*)', 1) <> '' THEN regexp_extract(regexp_extract(page_referrer, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)([^?#]*)', 1), '^(?:.*@)?(\[[^\]]*\]|[^:]*)', 1) END AS referrer_host, CAST(event_timestamp_utc AS DATE) AS day,
       CAST(COUNT(*) AS BIGINT) AS purchases, CAST(SUM(ga4_revenue) AS BIGINT) AS revenue
FROM dropped GROUP BY 1, 2
