SELECT CASE WHEN t_dat < DATE '2020-09-01' THEN 'train' WHEN t_dat < DATE '2020-09-08' THEN 'val' ELSE 'test' END AS split,
       t_dat, customer_id, article_id
FROM purchases
WHERE t_dat IS NOT NULL AND customer_id IS NOT NULL AND article_id IS NOT NULL
