WITH tracked AS (
  SELECT DISTINCT list_filter(event_params, lambda x: x.key = 'transaction_id')[1].value.string_value AS id
  FROM tracker_events WHERE event_name = 'purchase'
),
dated AS (
  SELECT order_id, property_id,
         CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                   THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS DATE) AS day
  FROM shop_orders WHERE order_id IS NOT NULL
),
daily AS (
  SELECT property_id, day, count(*) AS orders,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM tracked WHERE id = order_id)) AS suppressed
  FROM dated WHERE day IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT d.property_id, d.day, d.orders, d.suppressed, sum(b.orders) AS n, sum(b.suppressed) AS k
  FROM daily d LEFT JOIN daily b ON b.property_id = d.property_id AND b.day BETWEEN d.day - 7 AND d.day - 1
  GROUP BY ALL
)
SELECT property_id, day, orders, suppressed,
       CAST((20000 * suppressed + orders) // (2 * orders) AS DOUBLE) / 100.0 AS suppressed_pct,
       CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 100.0 AS baseline_pct,
       COALESCE(suppressed / orders > k / n + 3 * sqrt(k / n * (1 - k / n) / orders), false) AS alert
FROM compared
