-- uses: popular_lists
SELECT customer_id, lookup_group AS own_list FROM age_group WHERE lookup_group IN (SELECT list_used FROM popular_lists)
