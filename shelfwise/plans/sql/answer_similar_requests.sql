-- uses: content_similar_items
WITH asked AS (
  SELECT DISTINCT request_id, article_id, coalesce(list_size, 10) AS n,
         if(article_id IS NOT NULL AND n BETWEEN 1 AND 50, 'ok', 'invalid') AS status
  FROM api_requests WHERE endpoint = 'similar'
)
SELECT request_id, article_id, status,
       coalesce(list({'article_id': neighbor_id,
                      'similarity': round_even(CAST(printf('%.8e', score * 10000) AS DOUBLE), 0) / 10000} ORDER BY rank)
                FILTER (status = 'ok' AND rank <= n), []) AS similar_items
FROM asked LEFT JOIN content_similar_items USING (article_id)
GROUP BY request_id, article_id, status
