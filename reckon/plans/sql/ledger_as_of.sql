WITH win AS (
  SELECT order_id AS uid, financial_status AS ustatus, total_price AS uprice, updated_at AS last_updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) AS rn
        FROM order_updates WHERE financial_status IS NOT NULL AND updated_at <= TIMESTAMPTZ '2025-03-31 23:59:59+00')
  WHERE rn = 1
), upserted AS (
  SELECT o.order_id, o.order_name, o.property_id,
         CASE WHEN w.uid IS NOT NULL AND w.uprice IS NOT NULL THEN w.uprice ELSE o.total_price END AS total_price,
         o.currency,
         CASE WHEN w.uid IS NOT NULL THEN w.ustatus ELSE o.financial_status END AS financial_status,
         o.created_at, o.source_name, o.landing_site, w.last_updated_at,
         o.financial_status AS original_status
  FROM shop_orders o LEFT JOIN win w ON o.order_id = w.uid
)
SELECT order_id, order_name, property_id, total_price, currency, financial_status, created_at, source_name, landing_site, last_updated_at FROM upserted
