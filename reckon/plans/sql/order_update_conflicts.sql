SELECT order_id, CAST(updated_at AS TIMESTAMP) AS updated_at, CAST(COUNT(*) AS BIGINT) AS changes,
       list_sort(list_distinct(list(financial_status))) AS statuses,
       arg_max(financial_status, update_id) AS applied_status, MAX(update_id) AS applied_update_id
FROM order_updates
WHERE financial_status IS NOT NULL
GROUP BY order_id, updated_at
HAVING COUNT(DISTINCT financial_status) > 1
