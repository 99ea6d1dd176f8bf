SELECT order_id, created_at_utc, total_price, financial_status, reason IS NULL AS valid, reason
FROM (SELECT order_id, total_price, financial_status, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS created_at_utc,
       CASE WHEN order_id IS NULL OR regexp_full_match(order_id, '\s*') THEN 'missing_id'
            WHEN (CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END) IS NULL THEN 'bad_time'
            WHEN total_price IS NULL THEN 'missing_price'
            WHEN total_price < 0 THEN 'negative_price'
            WHEN financial_status IS NULL OR financial_status NOT IN ('paid', 'pending', 'authorized', 'partially_paid', 'partially_refunded', 'refunded', 'voided', 'cancelled') THEN 'unknown_status'
       END AS reason
      FROM shop_orders)
