-- uses: cold_users, lookup_lists
SELECT customer_id, rank, article_id, score, list_used
FROM cold_users LEFT JOIN lookup_lists USING (customer_id)
JOIN popular_lists ON list_used = coalesce(own_list, 'all')
WHERE n_train = 0 AND rank <= 12
