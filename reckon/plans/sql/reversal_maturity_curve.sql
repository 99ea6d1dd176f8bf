WITH started AS (
  SELECT property_id, order_id,
         min(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                  THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END) AS start_at
  FROM shop_orders WHERE order_id IS NOT NULL
  GROUP BY property_id, order_id
  HAVING NOT bool_or(coalesce(financial_status IN ('voided', 'refunded', 'cancelled'), false))
),
reversals AS (
  SELECT order_id, min(updated_at)::TIMESTAMP AS reversed_at FROM order_updates
  WHERE financial_status IN ('voided', 'refunded', 'cancelled') GROUP BY order_id
),
ages AS (
  SELECT property_id, age_days::INTEGER AS age_days,
         start_at + to_days(age_days::INTEGER) <= (SELECT max(updated_at)::TIMESTAMP FROM order_updates) AS seen,
         reversed_at <= start_at + to_days(age_days::INTEGER) AS undone
  FROM started LEFT JOIN reversals USING (order_id), range(1, 31) AS r(age_days)
  WHERE start_at IS NOT NULL
),
counted AS (
  SELECT property_id, age_days, count(*) FILTER (WHERE seen) AS observed, count(*) FILTER (WHERE seen AND undone) AS reversed
  FROM ages GROUP BY property_id, age_days
)
SELECT property_id, age_days, observed, reversed,
       CASE WHEN observed > 0 THEN ((20000 * reversed + observed) // (2 * observed)) / 100.0 END::DOUBLE AS reversed_pct
FROM counted
