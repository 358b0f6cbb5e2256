SELECT customer_id FROM customer_profiles
UNION
SELECT customer_id FROM purchases WHERE customer_id IS NOT NULL
