-- uses: recency_scores
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY CAST(printf('%.8e', score) AS DOUBLE) DESC, article_id) AS INT) AS rank,
       article_id, score
FROM recency_scores
QUALIFY rank <= 40
