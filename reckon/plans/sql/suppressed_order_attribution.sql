WITH tracked AS (
  SELECT list_filter(event_params, lambda x: x.key = 'transaction_id')[1].value.string_value AS id
  FROM tracker_events WHERE event_name = 'purchase'
),
lost AS (
  SELECT order_id, total_price, currency, landing_site
  FROM shop_orders o
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM tracked WHERE id IS NOT NULL)
    AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL AND financial_status IN ('voided', 'refunded', 'cancelled'))
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY total_price NULLS LAST, currency NULLS LAST, landing_site NULLS LAST) = 1
),
hits AS (
  SELECT list_filter(event_params, lambda x: x.key = 'transaction_id')[1].value.string_value AS id, received_at,
         traffic_source.source AS s, traffic_source.medium AS m, traffic_source.name AS c
  FROM deliveries WHERE event_name = 'purchase' AND traffic_source.source NOT IN ('', '(not set)')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, s NULLS FIRST, m NULLS FIRST, c NULLS FIRST) = 1
),
landed AS (
  SELECT *, string_split(regexp_extract(landing_site, '^[^?]*\?([^#]*)', 1), '&') AS parts FROM lost
),
read AS (
  SELECT *,
         url_decode(replace(substr(list_filter(parts, lambda p: starts_with(p, 'utm_source='))[1], 12), '+', ' ')) AS ls,
         url_decode(replace(substr(list_filter(parts, lambda p: starts_with(p, 'utm_medium='))[1], 12), '+', ' ')) AS lm,
         url_decode(replace(substr(list_filter(parts, lambda p: starts_with(p, 'utm_campaign='))[1], 14), '+', ' ')) AS lc
  FROM landed
)
SELECT order_id, total_price, currency,
       CASE WHEN h.id IS NOT NULL THEN s WHEN ls NOT IN ('', '(not set)') THEN ls END AS source,
       CASE WHEN h.id IS NOT NULL THEN m WHEN ls NOT IN ('', '(not set)') THEN lm END AS medium,
       CASE WHEN h.id IS NOT NULL THEN c WHEN ls NOT IN ('', '(not set)') THEN lc END AS campaign,
       CASE WHEN h.id IS NOT NULL THEN 'proxy' WHEN ls NOT IN ('', '(not set)') THEN 'landing_page' END AS evidence
FROM read LEFT JOIN hits h ON h.id = order_id
