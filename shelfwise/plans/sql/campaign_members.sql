SELECT DISTINCT *
FROM (SELECT request_id, unnest(customer_ids) AS customer_id, coalesce(list_size, 12) AS n
      FROM api_requests WHERE endpoint = 'recommend_batch')
WHERE customer_id IS NOT NULL AND n >= 1
