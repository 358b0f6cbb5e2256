-- uses: model_names, list_entries
SELECT model_name, count(customer_id) AS n_lists, coalesce(avg(categories / length), 0) AS mean_diversity,
       coalesce(avg(categories), 0) AS mean_categories,
       (SELECT count(DISTINCT coalesce(product_type_name, 'unk')) FROM articles) AS catalog_categories
FROM model_names
LEFT JOIN (SELECT model_name, customer_id, count(*) AS length, count(DISTINCT coalesce(product_type_name, 'unk')) AS categories
           FROM list_entries LEFT JOIN articles USING (article_id) GROUP BY ALL) USING (model_name)
GROUP BY model_name
