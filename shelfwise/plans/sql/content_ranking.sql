-- uses: user_history, content_similar_items
WITH latest AS (
  SELECT customer_id, article_id, least(count(*) OVER customer, 10) AS m, count(*) OVER customer - pos AS from_end
  FROM user_history WINDOW customer AS (PARTITION BY customer_id)
  QUALIFY from_end < 10
), votes AS (
  SELECT customer_id, neighbor_id AS article_id,
         sum(score * exp(CASE WHEN m = 1 THEN -1 ELSE -1 + (m - 1 - from_end) / (m - 1) END)) AS score
  FROM latest JOIN content_similar_items USING (article_id)
  WHERE rank <= 30
  GROUP BY customer_id, neighbor_id
)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY CAST(printf('%.8e', score) AS DOUBLE) DESC, article_id) AS INT) AS rank,
       article_id, score
FROM votes ANTI JOIN user_history USING (customer_id, article_id)
