-- uses: temporal_split
SELECT t_dat, customer_id, article_id, max(t_dat) OVER () - t_dat AS days_ago
FROM temporal_split
WHERE split = 'train'
