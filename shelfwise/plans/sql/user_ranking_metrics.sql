-- uses: model_names, list_entries, test_customers
WITH found AS (
  SELECT model_name, customer_id, place, row_number() OVER (PARTITION BY model_name, customer_id ORDER BY place) AS so_far
  FROM list_entries JOIN test_truth USING (customer_id, article_id)
)
SELECT model_name, customer_id, k, truth_size, CAST(count(*) FILTER (place <= k) AS INT) AS hits,
       hits / k AS precision_at_k, hits / truth_size AS recall,
       coalesce(sum(so_far / place) FILTER (place <= k), 0) / least(truth_size, k) AS ap,
       coalesce(sum(1 / log2(place + 1)) FILTER (place <= k), 0)
         / list_sum([1 / log2(p + 1) FOR p IN generate_series(1, least(truth_size, k))]) AS ndcg,
       CAST(hits > 0 AS INT) AS hit
FROM (SELECT *, unnest([5, 12, 20]) AS k FROM model_names, test_customers)
LEFT JOIN found USING (model_name, customer_id)
GROUP BY model_name, customer_id, k, truth_size
