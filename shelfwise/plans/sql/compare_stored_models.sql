-- uses: user_ranking_metrics
WITH measured AS (
  SELECT model_name, customer_id, unnest(['ap', 'ndcg', 'hit', 'recall']) AS metric, unnest([ap, ndcg, hit, recall]) AS value
  FROM user_ranking_metrics WHERE k = 12
), paired AS (
  SELECT own.model_name, metric, coalesce(live.value, 0) AS baseline, own.value - coalesce(live.value, 0) AS difference
  FROM measured own LEFT JOIN (FROM measured WHERE model_name = 'live') live USING (customer_id, metric)
  WHERE own.model_name <> 'live'
)
SELECT model_name, metric, count(*) AS users,
       count(*) FILTER (difference > 1e-12) AS wins, count(*) FILTER (difference < -1e-12) AS losses,
       avg(baseline) AS baseline_mean, avg(difference) AS mean_difference,
       mean_difference - 1.959963984540054 * stddev_samp(difference) / sqrt(users) AS ci_lower,
       mean_difference + 1.959963984540054 * stddev_samp(difference) / sqrt(users) AS ci_upper,
       CASE WHEN ci_lower > 1e-12 THEN 'better' WHEN ci_upper < -1e-12 THEN 'worse' ELSE 'undecided' END AS verdict
FROM paired GROUP BY model_name, metric
