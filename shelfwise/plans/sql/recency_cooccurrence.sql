-- uses: training_rows
WITH recent AS (
  SELECT customer_id, article_id, exp(-days_ago / 14) AS weight,
         row_number() OVER (PARTITION BY customer_id ORDER BY t_dat, article_id) AS place
  FROM training_rows WHERE days_ago <= 28
)
SELECT a.article_id AS article_a, b.article_id AS article_b, sum(a.weight * b.weight) AS score
FROM recent a JOIN recent b ON a.customer_id = b.customer_id AND a.place <> b.place
GROUP BY ALL
