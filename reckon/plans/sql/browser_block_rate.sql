SELECT property_id, day, purchases, server_only, browser_only, CASE WHEN (purchases) <> 0 THEN CAST(CASE WHEN ((server_only) < 0) <> ((purchases) < 0) THEN -1 ELSE 1 END * ((2 * (abs(CAST(server_only AS HUGEINT)) * 10000) + abs(CAST(purchases AS HUGEINT))) // (2 * abs(CAST(purchases AS HUGEINT)))) AS DOUBLE) / 100.0 END AS block_rate_pct
FROM (
  SELECT property_id, day, CAST(COUNT(*) AS BIGINT) AS purchases,
         CAST(COUNT(*) FILTER (WHERE s AND NOT b) AS BIGINT) AS server_only,
         CAST(COUNT(*) FILTER (WHERE b AND NOT s) AS BIGINT) AS browser_only
  FROM (SELECT property_id, CAST(make_timestamp(event_timestamp) AS DATE) AS day, event_id,
               bool_or(transport = 'server') AS s, bool_or(transport = 'browser') AS b
        FROM deliveries WHERE event_name = 'purchase' AND event_id IS NOT NULL GROUP BY 1, 2, 3)
  GROUP BY 1, 2
)
