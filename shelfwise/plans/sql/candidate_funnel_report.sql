-- uses: ranker_order, ground_truth
WITH votes AS (
  SELECT *, count(*) OVER (PARTITION BY customer_id, article_id) AS n_sources
  FROM (SELECT DISTINCT customer_id, article_id, source_name FROM candidate_feeds
        WHERE article_id IS NOT NULL AND source_rank >= 1)
), capped AS (
  SELECT customer_id, article_id, place FROM ranker_order LEFT JOIN articles USING (article_id) WHERE place <= 24
  QUALIFY row_number() OVER (PARTITION BY customer_id, coalesce(product_type_name, 'unknown') ORDER BY place) <= 3
), staged AS (
  SELECT DISTINCT 'delivered' AS stage, customer_id, article_id FROM votes
  UNION ALL SELECT 'fused', customer_id, article_id FROM ranker_order
  UNION ALL SELECT 'ranked', customer_id, article_id FROM ranker_order WHERE place <= 24
  UNION ALL (SELECT 'final', customer_id, article_id FROM capped
             QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY place) <= 12)
), counted AS (
  SELECT split, stage, is_total, source_name, count(*) AS candidates, count(bought) AS hits,
         count(bought) FILTER (n_sources = 1) AS sole_hits
  FROM staged
  JOIN (SELECT *, false AS is_total FROM votes
        UNION SELECT customer_id, article_id, '', n_sources, true FROM votes) USING (customer_id, article_id)
  JOIN (SELECT DISTINCT split, customer_id FROM ground_truth) USING (customer_id)
  LEFT JOIN (SELECT *, 1 AS bought FROM ground_truth) USING (split, customer_id, article_id)
  GROUP BY ALL
), sizes AS (
  SELECT split, count(*) AS truth_pairs,
         count(*) FILTER (customer_id IN (SELECT customer_id FROM votes)) AS covered_pairs
  FROM ground_truth GROUP BY split
), wanted AS (
  SELECT *, unnest(['delivered', 'fused', 'ranked', 'final']) AS stage
  FROM (SELECT *, unnest(['val', 'test']) AS split
        FROM (SELECT source_name, false AS is_total FROM candidate_feeds UNION SELECT '', true))
)
SELECT split, stage, is_total, source_name, coalesce(candidates, 0) AS candidates, coalesce(hits, 0) AS hits,
       coalesce(sole_hits, 0) AS sole_hits, coalesce(truth_pairs, 0) AS truth_pairs,
       coalesce(covered_pairs, 0) AS covered_pairs, coalesce(hits / truth_pairs, 0) AS recall,
       coalesce(hits / nullif(covered_pairs, 0), 0) AS covered_recall
FROM wanted LEFT JOIN counted USING (split, stage, is_total, source_name) LEFT JOIN sizes USING (split)
