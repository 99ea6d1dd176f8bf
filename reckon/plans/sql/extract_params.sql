SELECT event_date, event_timestamp, event_name, user_pseudo_id,
       list_filter(event_params, lambda x: x.key = 'page_location')[1].value.string_value AS page_location,
       list_filter(event_params, lambda x: x.key = 'page_referrer')[1].value.string_value AS page_referrer,
       list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
       list_filter(event_params, lambda x: x.key = 'value')[1].value.int_value AS value,
       list_filter(event_params, lambda x: x.key = 'value')[1].value.double_value AS value_double,
       list_filter(event_params, lambda x: x.key = 'transaction_id')[1].value.string_value AS transaction_id,
       CAST(CASE WHEN len(list_filter(event_params, lambda x: x.key = 'page_location')) > 1 THEN 1 ELSE 0 END + CASE WHEN len(list_filter(event_params, lambda x: x.key = 'page_referrer')) > 1 THEN 1 ELSE 0 END + CASE WHEN len(list_filter(event_params, lambda x: x.key = 'ga_session_id')) > 1 THEN 1 ELSE 0 END + CASE WHEN len(list_filter(event_params, lambda x: x.key = 'value')) > 1 THEN 1 ELSE 0 END + CASE WHEN len(list_filter(event_params, lambda x: x.key = 'transaction_id')) > 1 THEN 1 ELSE 0 END AS INTEGER) AS repeated_keys
FROM tracker_events
