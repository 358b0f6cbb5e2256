-- uses: temporal_split
SELECT DISTINCT split, customer_id, article_id FROM temporal_split WHERE split <> 'train'
