-- uses: id_index
SELECT customer_id, article_id, c.idx AS customer_idx, a.idx AS article_idx,
       count(*) AS n_purchases, ln(1 + count(*)) AS confidence
FROM training_rows
JOIN id_index c ON c.entity = 'customer' AND c.entity_id = customer_id
JOIN id_index a ON a.entity = 'article' AND a.entity_id = article_id
GROUP BY ALL
