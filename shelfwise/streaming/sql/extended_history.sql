-- uses: temporal_split
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY t_dat, article_id) AS pos, article_id, t_dat,
       exp((t_dat - max(t_dat) OVER (PARTITION BY customer_id)) / 14) AS weight
FROM temporal_split
WHERE customer_id IN (SELECT customer_id FROM temporal_split WHERE split <> 'train')
