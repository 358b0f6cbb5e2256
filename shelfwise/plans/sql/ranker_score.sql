-- uses: feature_vectors
WITH RECURSIVE paths AS (
  SELECT customer_id, article_id, node_id FROM feature_vectors JOIN ranker_nodes ON node_depth = 0
  UNION ALL
  SELECT customer_id, article_id, if(coalesce(features[feature_no], 0) <= threshold, left_id, right_id)
  FROM paths JOIN ranker_nodes USING (node_id) JOIN feature_vectors USING (customer_id, article_id)
  LEFT JOIN feature_names USING (feature_name)
  WHERE NOT is_leaf
)
SELECT customer_id, article_id, coalesce(total, 0) AS rank_score
FROM feature_vectors
LEFT JOIN (SELECT customer_id, article_id, sum(node_value) AS total
           FROM paths JOIN ranker_nodes USING (node_id) WHERE is_leaf GROUP BY ALL) USING (customer_id, article_id)
