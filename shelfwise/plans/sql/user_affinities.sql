-- uses: behaviour
SELECT customer_id, attribute, attribute_value, count(*) AS n_purchases, count(*) / purchase_count AS affinity
FROM training_rows
JOIN (SELECT article_id, unnest(['section', 'color', 'product_type']) AS attribute,
             unnest([section_name, colour_group_name, product_type_name]) AS attribute_value
      FROM articles) USING (article_id)
JOIN behaviour USING (customer_id)
WHERE attribute_value IS NOT NULL
GROUP BY customer_id, attribute, attribute_value, purchase_count
