SELECT event_date,
       CAST(date_diff('day', make_timestamp(event_timestamp)::DATE, try_strptime(event_date, '%Y%m%d')::DATE) AS INTEGER) AS days_late,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS purchases
FROM tracker_events GROUP BY ALL
