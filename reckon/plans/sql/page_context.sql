WITH p AS (
  SELECT event_date, event_timestamp, event_name, user_pseudo_id,
         list_filter(event_params, lambda x: x.key = 'page_location')[1].value.string_value AS page_location,
         list_filter(event_params, lambda x: x.key = 'page_referrer')[1].value.string_value AS page_referrer
  FROM tracker_events
)
SELECT event_date, event_timestamp, event_name, user_pseudo_id, page_location,
       CASE WHEN regexp_matches(page_location, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)([^?#]*)') AND regexp_extract(regexp_extract(page_location, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)([^?#]*)', 1), '^(?:.*@)?(\[[^\]]*\]|[^:]*)', 1) <> '' THEN regexp_extract(regexp_extract(page_location, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)([^?#]*)', 1), '^(?:.*@)?(\[[^\]]*\]|[^:]*)', 1) END AS page_host, CASE WHEN (CASE WHEN regexp_matches(page_location, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)([^?#]*)') AND regexp_extract(regexp_extract(page_location, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)([^?#]*)', 1), '^(?:.*@)?(\[[^\]]*\]|[^:]*)', 1) <> '' THEN regexp_extract(regexp_extract(page_location, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)([^?#]*)', 1), '^(?:.*@)?(\[[^\]]*\]|[^:]*)', 1) END) IS NOT NULL THEN regexp_extract(page_location, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)([^?#]*)', 2) END AS page_path,
       page_referrer, CASE WHEN regexp_matches(page_referrer, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)([^?#]*)') AND regexp_extract(regexp_extract(page_referrer, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)([^?#]*)', 1), '^(?:.*@)?(\[[^\]]*\]|[^:]*)', 1) <> '' THEN regexp_extract(regexp_extract(page_referrer, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)([^?#]*)', 1), '^(?:.*@)?(\[[^\]]*\]|[^:]*)', 1) END AS referrer_host
FROM p
