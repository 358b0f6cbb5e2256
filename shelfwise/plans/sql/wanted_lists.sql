-- uses: all_customers
SELECT customer_id, 12 AS n FROM all_customers
