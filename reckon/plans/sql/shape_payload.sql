SELECT event_id, transport, received_at, event_date, event_timestamp, event_name,
       list_filter(event_params, lambda x: x.key IN ('transaction_id', 'value', 'currency')) AS event_params,
       traffic_source, property_id, user_id, CAST(NULL AS VARCHAR) AS ip, ad_storage, analytics_storage,
       list_filter(user_properties, lambda x: x.key IN ('tier')) AS user_properties
FROM deliveries
