-- uses: all_customers, training_rows
SELECT customer_id, count(article_id) AS n_train, count(article_id) < 3 AS is_cold
FROM all_customers LEFT JOIN training_rows USING (customer_id)
GROUP BY customer_id
