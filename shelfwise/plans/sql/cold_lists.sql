-- uses: audience, content_ranking, lookup_lists
WITH cold AS (
  SELECT customer_id, n, if(n_rows = 0, 0, greatest(n * n_rows // 3, 1)) AS slots, coalesce(own_list, 'all') AS list_used
  FROM audience LEFT JOIN lookup_lists USING (customer_id) WHERE is_cold_start AND n >= 1
), proposed AS (
  SELECT customer_id, n, 'content' AS source_name, rank AS source_rank, article_id, score
  FROM cold JOIN content_ranking USING (customer_id) WHERE rank <= slots
  UNION ALL
  SELECT customer_id, n, 'popularity', rank, article_id, score
  FROM cold JOIN popular_lists USING (list_used) WHERE rank <= n - slots
)
SELECT customer_id, n, CAST(row_number() OVER (PARTITION BY customer_id, n ORDER BY source_name, source_rank) AS INT) AS rank,
       article_id, score, source_name
FROM (SELECT * FROM proposed QUALIFY row_number() OVER (PARTITION BY customer_id, n, article_id ORDER BY source_name) = 1)
