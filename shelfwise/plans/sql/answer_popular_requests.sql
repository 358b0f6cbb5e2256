-- uses: popular_lists
WITH asked AS (
  SELECT DISTINCT request_id, r.age_group, coalesce(list_size, 12) AS n, if(n BETWEEN 1 AND 50, 'ok', 'invalid') AS status,
         CASE WHEN r.age_group IN (SELECT list_used FROM popular_lists) THEN r.age_group ELSE 'all' END AS list_used
  FROM api_requests r WHERE endpoint = 'popular'
)
SELECT request_id, asked.age_group, status,
       coalesce(list({'article_id': article_id,
                      'popularity_score': round_even(CAST(printf('%.8e', score * 10000) AS DOUBLE), 0) / 10000} ORDER BY rank)
                FILTER (status = 'ok' AND rank <= n), []) AS popular_items
FROM asked LEFT JOIN (SELECT * FROM popular_lists WHERE rank <= 50) USING (list_used)
GROUP BY request_id, asked.age_group, status
