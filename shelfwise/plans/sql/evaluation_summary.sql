-- uses: user_ranking_metrics
WITH reach AS (
  SELECT model_name, count(DISTINCT customer_id) FILTER (truth_size > 0) AS evaluated_users,
         count(DISTINCT article_id) FILTER (truth_size > 0) AS shown,
         count(DISTINCT article_id) FILTER (article_id NOT IN (SELECT article_id FROM test_truth))
           + (SELECT count(DISTINCT article_id) FROM test_truth) AS known
  FROM list_entries LEFT JOIN test_customers USING (customer_id)
  GROUP BY model_name
)
SELECT model_name, k, count(customer_id) AS users, coalesce(max(evaluated_users), 0) AS evaluated_users,
       coalesce(avg(precision_at_k), 0) AS mean_precision, coalesce(avg(recall), 0) AS mean_recall,
       coalesce(avg(ap), 0) AS mean_ap, coalesce(avg(ndcg), 0) AS mean_ndcg, coalesce(avg(hit), 0) AS hit_rate,
       coalesce(max(shown / nullif(known, 0)), 0) AS catalog_coverage
FROM (SELECT model_name, unnest([5, 12, 20]) AS k FROM model_names)
LEFT JOIN user_ranking_metrics USING (model_name, k) LEFT JOIN reach USING (model_name)
GROUP BY model_name, k
