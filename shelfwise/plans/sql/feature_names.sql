SELECT unnest(names) AS feature_name, generate_subscripts(names, 1) AS feature_no
FROM (SELECT ['purchase_count', 'unique_items', 'purchase_recency_days', 'purchase_frequency', 'color_diversity', 'age',
              'total_purchases', 'unique_buyers', 'repurchase_rate', 'days_since_first_purchase', 'section_popularity_rank',
              'user_section_affinity', 'user_color_affinity', 'user_product_type_affinity',
              'als_score', 'content_score', 'popularity_score', 'two_tower_score', 'fused_score', 'n_sources'] AS names)
