-- uses: user_features, user_history, segment_assign, list_entries, test_customers
WITH catalog AS (
  SELECT article_id, struct_pack(article_id, product_type_name, colour_group_name, section_name) AS entry FROM articles
), recent AS (
  SELECT customer_id, list(entry ORDER BY pos) AS recent_history
  FROM (SELECT * FROM user_history QUALIFY pos > max(pos) OVER (PARTITION BY customer_id) - 5)
  JOIN catalog USING (article_id)
  GROUP BY customer_id
), shown AS (
  SELECT customer_id, list(struct_insert(entry, bought := found IS NOT NULL) ORDER BY place) AS recommendations,
         count(found) AS hits
  FROM list_entries JOIN catalog USING (article_id)
  LEFT JOIN (SELECT *, true AS found FROM test_truth) USING (customer_id, article_id)
  WHERE model_name = 'live'
  GROUP BY customer_id
)
SELECT customer_id, purchase_count, unique_items, age, color_diversity, segment_id,
       coalesce(recent_history, []) AS recent_history, coalesce(recommendations, []) AS recommendations,
       coalesce(hits, 0) AS hits, truth_size AS test_articles
FROM user_features JOIN test_customers USING (customer_id) JOIN segment_assign USING (customer_id)
LEFT JOIN recent USING (customer_id) LEFT JOIN shown USING (customer_id)
