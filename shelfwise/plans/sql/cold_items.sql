-- uses: training_rows
SELECT article_id, count(customer_id) AS n_train, count(customer_id) = 0 AS is_cold
FROM articles LEFT JOIN training_rows USING (article_id)
GROUP BY article_id
