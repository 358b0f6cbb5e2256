-- uses: behaviour
SELECT customer_id,
       unnest(['purchase_count', 'unique_items', 'purchase_recency_days', 'purchase_frequency', 'color_diversity']) AS feature_name,
       unnest([purchase_count, unique_items, purchase_recency_days, purchase_frequency, color_diversity]) AS value
FROM behaviour
