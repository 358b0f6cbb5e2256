-- uses: behaviour, test_customers
WITH eligible AS (
  SELECT customer_id, purchase_count, color_diversity FROM behaviour JOIN test_customers USING (customer_id)
)
(SELECT 'power_buyer' AS archetype, * FROM eligible ORDER BY purchase_count DESC, customer_id LIMIT 1)
UNION ALL
(SELECT 'casual_shopper', * FROM eligible
 WHERE abs(purchase_count - (SELECT median(purchase_count) FROM eligible)) <= 3 ORDER BY customer_id LIMIT 1)
UNION ALL
(SELECT 'cold_user', * FROM eligible WHERE purchase_count <= 5 ORDER BY purchase_count, customer_id LIMIT 1)
UNION ALL
(SELECT 'style_explorer', * FROM eligible ORDER BY color_diversity DESC, customer_id LIMIT 1)
UNION ALL
(SELECT 'brand_loyalist', * FROM eligible WHERE purchase_count >= 15 ORDER BY color_diversity, customer_id LIMIT 1)
