-- uses: training_rows
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY t_dat, article_id) AS INT) AS pos,
       article_id, t_dat, exp(-days_ago / 14) AS weight
FROM training_rows
