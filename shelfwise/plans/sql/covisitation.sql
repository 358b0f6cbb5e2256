-- uses: training_rows
WITH items AS (SELECT DISTINCT customer_id, t_dat, article_id FROM training_rows)
SELECT a.article_id AS article_a, b.article_id AS article_b, count(*) AS baskets,
       count(*) / max(count(*)) OVER () AS score
FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.t_dat = b.t_dat AND a.article_id < b.article_id
GROUP BY a.article_id, b.article_id
