-- uses: rank_fusion, user_features, item_features, user_affinities
WITH joined AS (
  SELECT f.customer_id, f.article_id,
         purchase_count, unique_items, purchase_recency_days, purchase_frequency, color_diversity, age,
         total_purchases, unique_buyers, repurchase_rate, days_since_first_purchase, section_popularity_rank,
         s.affinity AS user_section_affinity, c.affinity AS user_color_affinity, p.affinity AS user_product_type_affinity,
         als_score, content_score, popularity_score, two_tower_score, fused_score, n_sources
  FROM rank_fusion f
  LEFT JOIN user_features u ON u.customer_id = f.customer_id
  LEFT JOIN item_features i ON i.article_id = f.article_id
  LEFT JOIN articles a ON a.article_id = f.article_id
  LEFT JOIN user_affinities s
    ON s.customer_id = f.customer_id AND s.attribute = 'section' AND s.attribute_value = a.section_name
  LEFT JOIN user_affinities c
    ON c.customer_id = f.customer_id AND c.attribute = 'color' AND c.attribute_value = a.colour_group_name
  LEFT JOIN user_affinities p
    ON p.customer_id = f.customer_id AND p.attribute = 'product_type' AND p.attribute_value = a.product_type_name
)
SELECT customer_id, article_id, CAST(coalesce(COLUMNS(* EXCLUDE (customer_id, article_id)), 0) AS DOUBLE) FROM joined
