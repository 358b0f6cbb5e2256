-- uses: training_rows
SELECT customer_id, count(*) AS purchase_count, count(DISTINCT article_id) AS unique_items,
       count(DISTINCT section_name) AS unique_sections, count(DISTINCT colour_group_name) AS unique_colors,
       CAST(min(days_ago) AS INT) AS purchase_recency_days,
       count(*) / (max(days_ago) - min(days_ago) + 1) AS purchase_frequency,
       count(DISTINCT colour_group_name) / count(*) AS color_diversity
FROM training_rows LEFT JOIN articles USING (article_id)
GROUP BY customer_id
