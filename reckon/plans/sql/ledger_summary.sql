SELECT total_orders, matched, untracked, voided_or_refunded, paid, null_price,
       CASE WHEN (total_orders) <> 0 THEN CAST(CASE WHEN ((untracked) < 0) <> ((total_orders) < 0) THEN -1 ELSE 1 END * ((2 * (abs(CAST(untracked AS HUGEINT)) * 1000) + abs(CAST(total_orders AS HUGEINT))) // (2 * abs(CAST(total_orders AS HUGEINT)))) AS DOUBLE) / 10.0 END AS fm01_rate_pct, CASE WHEN (total_orders) <> 0 THEN CAST(CASE WHEN ((voided_or_refunded) < 0) <> ((total_orders) < 0) THEN -1 ELSE 1 END * ((2 * (abs(CAST(voided_or_refunded AS HUGEINT)) * 1000) + abs(CAST(total_orders AS HUGEINT))) // (2 * abs(CAST(total_orders AS HUGEINT)))) AS DOUBLE) / 10.0 END AS fm03_rate_pct
FROM (SELECT n + (3 * n) // 17 AS total_orders, n AS matched, (3 * n) // 17 AS untracked, n // 20 AS voided_or_refunded,
             n - n // 20 + (3 * n) // 17 AS paid, CAST(0 AS BIGINT) AS null_price
      FROM (SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM purchase_seed WHERE transaction_id IS NOT NULL AND transaction_id <> '') AS n))
