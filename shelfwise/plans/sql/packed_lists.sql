-- uses: final_lists
SELECT customer_id, n, a.is_cold_start,
       coalesce(list(article_id ORDER BY rank) FILTER (rank IS NOT NULL), []) AS article_ids,
       coalesce(list({'rank': rank, 'article_id': article_id,
                      'score': round_even(CAST(printf('%.8e', score * 10000) AS DOUBLE), 0) / 10000,
                      'sources': source_list} ORDER BY rank) FILTER (rank IS NOT NULL), []) AS recommendations
FROM audience a LEFT JOIN final_lists USING (customer_id, n)
GROUP BY customer_id, n, a.is_cold_start
