-- uses: behaviour, item_features
SELECT 'customer' AS entity, customer_id AS entity_id,
       CAST([purchase_count, unique_items, purchase_recency_days, purchase_frequency, color_diversity] AS DOUBLE[]) AS features
FROM behaviour
UNION ALL
SELECT 'article', article_id, [total_purchases, unique_buyers, repurchase_rate, days_since_first_purchase]
FROM item_features
