-- uses: training_rows
SELECT entity, entity_id, row_number() OVER (PARTITION BY entity ORDER BY min(t_dat), entity_id) - 1 AS idx
FROM (SELECT 'customer' AS entity, customer_id AS entity_id, t_dat FROM training_rows
      UNION ALL
      SELECT 'article', article_id, t_dat FROM training_rows)
GROUP BY entity, entity_id
