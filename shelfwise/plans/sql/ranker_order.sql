-- uses: ranker_score
SELECT customer_id, article_id, rank_score, fusion_rank, source_list,
       CAST(row_number() OVER (PARTITION BY customer_id
                               ORDER BY CAST(printf('%.8e', rank_score) AS DOUBLE) DESC, fusion_rank) AS INT) AS place
FROM rank_fusion JOIN ranker_score USING (customer_id, article_id)
