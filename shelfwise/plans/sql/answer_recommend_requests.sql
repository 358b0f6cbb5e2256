-- uses: wanted_lists = single_requests, packed_lists
SELECT request_id, customer_id, if(customer_id IS NULL OR n < 1, 'invalid', 'ok') AS status,
       is_cold_start, coalesce(recommendations, []) AS recommendations
FROM (SELECT DISTINCT request_id, customer_id, coalesce(list_size, 12) AS n FROM api_requests WHERE endpoint = 'recommend')
LEFT JOIN packed_lists USING (customer_id, n)
