-- uses: feature_vectors, ground_truth
SELECT customer_id, article_id, fusion_rank, features, CAST(split IS NOT NULL AS INT) AS label,
       CAST(count(*) OVER (PARTITION BY customer_id) AS INT) AS group_size
FROM rank_fusion JOIN feature_vectors USING (customer_id, article_id)
LEFT JOIN (SELECT * FROM ground_truth WHERE split = 'val') USING (customer_id, article_id)
WHERE customer_id IN (SELECT customer_id FROM training_rows)
  AND customer_id IN (SELECT customer_id FROM ground_truth WHERE split = 'val')
