-- uses: user_history, recency_cooccurrence
SELECT *
FROM (SELECT customer_id, article_b AS article_id, 2 * sum(weight * score) AS score
      FROM user_history h JOIN recency_cooccurrence ON article_a = h.article_id
      GROUP BY customer_id, article_b)
ANTI JOIN user_history USING (customer_id, article_id)
