WITH votes AS (
  SELECT customer_id, source_name, source_rank, article_id, if(score IS NULL OR isnan(score), 0, score) AS clean_score,
         CASE source_name WHEN 'als' THEN 1.0e0 WHEN 'two_tower' THEN 0.9e0 WHEN 'recency' THEN 0.8e0
                          WHEN 'popularity' THEN 0.3e0 ELSE 0.5e0 END AS weight
  FROM candidate_feeds
  WHERE article_id IS NOT NULL AND source_rank >= 1
  QUALIFY row_number() OVER (PARTITION BY customer_id, source_name, article_id ORDER BY source_rank, clean_score DESC) = 1
), fused AS (
  SELECT customer_id, article_id, sum(weight / (59e0 + source_rank)) AS fused_score, CAST(count(*) AS INT) AS n_sources,
         string_agg(source_name, ',' ORDER BY source_name) AS source_list,
         coalesce(max(clean_score) FILTER (source_name = 'als'), 0) AS als_score,
         coalesce(max(clean_score) FILTER (source_name = 'content'), 0) AS content_score,
         coalesce(max(clean_score) FILTER (source_name = 'popularity'), 0) AS popularity_score,
         coalesce(max(clean_score) FILTER (source_name = 'recency'), 0) AS recency_score,
         coalesce(max(clean_score) FILTER (source_name = 'two_tower'), 0) AS two_tower_score
  FROM votes GROUP BY customer_id, article_id
)
SELECT customer_id, article_id,
       CAST(row_number() OVER (PARTITION BY customer_id
                               ORDER BY CAST(printf('%.8e', fused_score) AS DOUBLE) DESC, article_id) AS INT) AS fusion_rank,
       * EXCLUDE (customer_id, article_id)
FROM fused
QUALIFY fusion_rank <= 100
