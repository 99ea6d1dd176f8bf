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
, counts AS (
  SELECT 'FM-01' AS mode_id, (SELECT COUNT(*) FROM shop_orders o WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staged s WHERE s.transaction_id = o.order_id)) AS n
  UNION ALL SELECT 'FM-02', (SELECT COUNT(*) FROM staged WHERE session_source = '(direct)' AND contains(page_referrer, 'google.com'))
  UNION ALL SELECT 'FM-03', (SELECT COUNT(*) FROM staged p JOIN shop_orders o ON p.transaction_id = o.order_id WHERE o.financial_status IN ('voided', 'refunded', 'cancelled'))
  UNION ALL SELECT 'FM-04', (SELECT COUNT(*) FROM staged WHERE utm_source IS NULL OR utm_source = '(not set)')
  UNION ALL SELECT 'FM-05', (SELECT COUNT(*) FROM (SELECT transaction_id FROM staged GROUP BY 1 HAVING COUNT(*) > 1))
)
SELECT f.mode_id, f.title, f.severity, f.probability, CAST(f.severity * f.probability AS INTEGER) AS rpn,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS findings,
       CAST(row_number() OVER (ORDER BY f.severity * f.probability DESC, f.mode_id ASC) AS INTEGER) AS rank
FROM failure_modes f LEFT JOIN counts c ON f.mode_id = c.mode_id
