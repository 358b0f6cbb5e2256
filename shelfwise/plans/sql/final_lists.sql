-- uses: cold_lists, warm_order
WITH capped AS (
  SELECT customer_id, n, place, article_id, rank_score, source_list
  FROM audience JOIN warm_order USING (customer_id) LEFT JOIN articles USING (article_id)
  WHERE NOT is_cold_start AND place <= 2 * n
  QUALIFY row_number() OVER (PARTITION BY customer_id, n, coalesce(product_type_name, 'unknown') ORDER BY place) <= 3
)
SELECT customer_id, n, CAST(row_number() OVER (PARTITION BY customer_id, n ORDER BY place) AS INT) AS rank,
       article_id, rank_score AS score, source_list, false AS is_cold_start
FROM capped QUALIFY rank <= n
UNION ALL
SELECT customer_id, n, rank, article_id, score, '', true FROM cold_lists
