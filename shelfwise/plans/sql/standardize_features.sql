-- uses: behaviour_scaling
SELECT customer_id,
       max(z) FILTER (feature_name = 'purchase_count') AS z_purchase_count,
       max(z) FILTER (feature_name = 'unique_items') AS z_unique_items,
       max(z) FILTER (feature_name = 'purchase_recency_days') AS z_purchase_recency_days,
       max(z) FILTER (feature_name = 'purchase_frequency') AS z_purchase_frequency,
       max(z) FILTER (feature_name = 'color_diversity') AS z_color_diversity
FROM (SELECT *, (value - mean) / deviation AS z FROM behaviour_values JOIN behaviour_scaling USING (feature_name))
GROUP BY customer_id
