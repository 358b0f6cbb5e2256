-- uses: rank_fusion, usable_vectors
WITH RECURSIVE candidates AS (
  SELECT customer_id, article_id, fusion_rank, fused_score, embedding, count(*) OVER customer AS length,
         fused_score / max(fused_score) OVER customer AS relevance, sqrt(list_dot_product(embedding, embedding)) AS norm
  FROM rank_fusion LEFT JOIN usable_vectors ON entity = 'article' AND entity_id = article_id
  WINDOW customer AS (PARTITION BY customer_id)
), cosines AS (
  SELECT customer_id, a.article_id, b.article_id AS picked,
         list_dot_product(a.embedding, b.embedding) / nullif(a.norm * b.norm, 0) AS cosine
  FROM candidates a JOIN candidates b USING (customer_id)
), remaining AS (
  SELECT customer_id, article_id, 1 AS turn, 0e0 AS closest FROM candidates
  UNION ALL
  SELECT customer_id, article_id, turn + 1, greatest(closest, coalesce(cosine, 0))
  FROM (SELECT customer_id, article_id, turn, closest,
               first_value(article_id) OVER (
                 PARTITION BY customer_id
                 ORDER BY if(length > 12, round(0.7e0 * relevance - 0.3e0 * closest, 9), -fusion_rank) DESC, article_id
               ) AS picked
        FROM remaining JOIN candidates USING (customer_id, article_id))
  JOIN cosines USING (customer_id, article_id, picked)
  WHERE article_id <> picked AND turn <= 12
)
SELECT customer_id, max(turn) AS rank, article_id, fused_score AS score
FROM remaining JOIN candidates USING (customer_id, article_id)
GROUP BY customer_id, article_id, fused_score
HAVING max(turn) <= 12
