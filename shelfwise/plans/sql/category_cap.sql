-- uses: rank_fusion
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY fusion_rank) AS INT) AS rank,
       article_id, category, fusion_rank, fused_score
FROM (SELECT *, coalesce(product_type_name, 'unknown') AS category
      FROM rank_fusion LEFT JOIN articles USING (article_id)
      QUALIFY row_number() OVER (PARTITION BY customer_id, category ORDER BY fusion_rank) <= 3)
QUALIFY rank <= 12
