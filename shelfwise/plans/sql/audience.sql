-- uses: wanted_lists, user_history
SELECT customer_id, CAST(n AS BIGINT) AS n, count(pos) AS n_rows, count(pos) < 3 AS is_cold_start
FROM (SELECT DISTINCT customer_id, n FROM wanted_lists) LEFT JOIN user_history USING (customer_id)
GROUP BY customer_id, n
