SELECT DISTINCT request_id, requested_at, customer_id, coalesce(list_size, 12) AS n
FROM api_requests
WHERE endpoint = 'recommend' AND customer_id IS NOT NULL AND coalesce(list_size, 12) >= 1
