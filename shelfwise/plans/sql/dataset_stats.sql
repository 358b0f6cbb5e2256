WITH labelled AS (
  SELECT CASE WHEN t_dat IS NULL OR customer_id IS NULL OR article_id IS NULL THEN 'none'
              WHEN t_dat < DATE '2020-09-01' THEN 'train'
              WHEN t_dat < DATE '2020-09-08' THEN 'val' ELSE 'test' END AS split,
         customer_id, article_id,
         article_id IN (SELECT article_id FROM articles) AS catalogued,
         customer_id IN (SELECT customer_id FROM customer_profiles) AS profiled
  FROM purchases
)
SELECT s.split, count(l.split) AS n_rows,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT article_id) AS n_articles,
       count(DISTINCT (customer_id, article_id)) FILTER (customer_id IS NOT NULL AND article_id IS NOT NULL) AS n_pairs,
       n_pairs / nullif(n_customers * n_articles, 0) AS density,
       count(article_id) FILTER (NOT catalogued) AS uncatalogued_rows,
       count(customer_id) FILTER (NOT profiled) AS unprofiled_rows,
       (SELECT count(*) FROM articles) AS catalog_rows,
       (SELECT count(*) FROM customer_profiles) AS profile_rows
FROM (VALUES ('train'), ('val'), ('test'), ('none')) s(split)
LEFT JOIN labelled l ON l.split = s.split
GROUP BY s.split
