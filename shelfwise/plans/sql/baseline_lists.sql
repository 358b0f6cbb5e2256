-- uses: retrieved = age_group_lists, test_customers
SELECT 'baseline' AS model_name, customer_id, list(article_id ORDER BY rank) AS article_ids
FROM retrieved JOIN test_customers USING (customer_id)
WHERE rank <= 12
GROUP BY customer_id
