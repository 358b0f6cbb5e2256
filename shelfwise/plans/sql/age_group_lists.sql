-- uses: all_customers, lookup_lists
SELECT customer_id, rank, article_id, score
FROM all_customers LEFT JOIN lookup_lists USING (customer_id)
JOIN popular_lists ON list_used = coalesce(own_list, 'all') AND rank <= 12
