WITH s AS (
  SELECT regexp_replace(transaction_id, '^\s+|\s+$', '', 'g') AS transaction_id,
         regexp_replace(ga4_revenue, '^\s+|\s+$', '', 'g') AS rev,
         event_date,
         regexp_extract(event_timestamp_utc, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,6}))?(\+00:00|Z)?$', ['d', 't', 'f', 'g', 'z']) AS m,
         regexp_full_match(event_timestamp_utc, '([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,6}))?(\+00:00|Z)?') AS ok
  FROM purchase_seed
  WHERE transaction_id IS NOT NULL AND transaction_id <> ''
)
SELECT transaction_id,
       CASE WHEN regexp_full_match(rev, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(rev AS DOUBLE) END AS ga4_revenue,
       event_date,
       CASE WHEN ok THEN try_strptime(m.d || ' ' || m.t, '%Y-%m-%d %H:%M:%S')
                         + to_microseconds(CAST(rpad(m.g, 6, '0') AS BIGINT)) END AS event_timestamp_utc
FROM s
