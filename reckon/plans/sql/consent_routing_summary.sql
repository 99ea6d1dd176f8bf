WITH dd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at ASC NULLS LAST,
            CASE WHEN transport = 'server' THEN 0 ELSE 1 END, transport) AS rn
    FROM deliveries WHERE event_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM deliveries WHERE event_id IS NULL
),
routed AS (
  SELECT d.destination, event_id, transport, received_at, event_timestamp, event_name, event_params, property_id,
         CASE WHEN full_consent THEN user_id END AS user_id, CASE WHEN full_consent THEN ip END AS ip,
         CASE WHEN full_consent THEN user_properties END AS user_properties, NOT full_consent AS anonymised
  FROM (SELECT *, COALESCE(ad_storage = 'granted' AND analytics_storage = 'granted', false) AS full_consent,
               CASE WHEN ad_storage = 'granted' THEN ['analytics', 'advertising'] ELSE ['analytics'] END AS dests FROM dd) x,
       unnest(x.dests) AS d(destination)
)
SELECT property_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, destination,
       CAST(COUNT(*) AS BIGINT) AS hits, CAST(COUNT(*) FILTER (WHERE anonymised) AS BIGINT) AS anonymised
FROM routed GROUP BY 1, 2, 3
