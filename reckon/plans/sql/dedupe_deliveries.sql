WITH dd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at ASC NULLS LAST,
            CASE WHEN transport = 'server' THEN 0 ELSE 1 END, transport) AS rn
    FROM deliveries WHERE event_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM deliveries WHERE event_id IS NULL
)
SELECT * FROM dd
