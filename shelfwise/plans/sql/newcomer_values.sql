-- uses: training_rows
SELECT customer_id,
       unnest(['purchase_count', 'unique_items', 'purchase_recency_days', 'purchase_frequency', 'color_diversity']) AS feature_name,
       unnest([count(*), count(DISTINCT article_id), min(days_ago), count(*) / (max(days_ago) - min(days_ago) + 1),
               count(DISTINCT colour_group_name) / count(*)]) AS value
FROM (SELECT *, max(t_dat) OVER () - t_dat AS days_ago FROM temporal_split WHERE split <> 'train')
LEFT JOIN articles USING (article_id)
WHERE customer_id NOT IN (SELECT customer_id FROM training_rows)
GROUP BY customer_id
