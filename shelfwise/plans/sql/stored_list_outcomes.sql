WITH stored AS (
  SELECT customer_id, list_size AS n, created_at, article_ids AS stored_ids,
         (epoch_us(TIMESTAMP '2020-09-08 00:00:00') - epoch_us(created_at)) // 1000000 AS age
  FROM served_lists
  WHERE model_name = 'live' AND created_at <= TIMESTAMP '2020-09-08 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY customer_id, list_size ORDER BY created_at DESC, list_id DESC) = 1
), last_purchases AS (
  SELECT customer_id, max(received_at) AS last_purchase
  FROM purchases WHERE received_at <= TIMESTAMP '2020-09-08 00:00:00' GROUP BY customer_id
)
SELECT customer_id, n, stored_ids, age,
       CASE WHEN stored_ids IS NULL THEN 'missing' WHEN age >= 300 THEN 'expired'
            WHEN last_purchase > created_at THEN 'invalidated' ELSE 'reused' END AS outcome
FROM (SELECT customer_id, n FROM stored UNION SELECT customer_id, 12 FROM customer_profiles)
LEFT JOIN stored USING (customer_id, n) LEFT JOIN last_purchases USING (customer_id)
