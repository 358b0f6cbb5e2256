-- uses: streamed_rows
SELECT customer_id, count(*) AS purchase_count, count(DISTINCT article_id) AS unique_items,
       count(DISTINCT colour_group_name) AS unique_colors, min(t_dat) AS first_date, max(t_dat) AS last_date,
       purchase_count / (last_date - first_date + 1) AS purchase_frequency,
       unique_colors / purchase_count AS color_diversity, purchase_count < 3 AS is_cold
FROM streamed_rows LEFT JOIN articles USING (article_id)
GROUP BY customer_id
