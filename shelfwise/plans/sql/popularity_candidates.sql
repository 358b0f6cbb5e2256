-- uses: all_customers, buyer_ages, popular_lists
SELECT customer_id, rank, article_id, score
FROM (SELECT customer_id, CASE WHEN b.age_group IN (SELECT list_used FROM popular_lists) THEN b.age_group ELSE 'all' END AS list_used
      FROM all_customers LEFT JOIN buyer_ages b USING (customer_id))
JOIN popular_lists USING (list_used)
WHERE rank <= 50
