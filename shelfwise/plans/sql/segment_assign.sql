-- uses: all_customers, nearest_centres
SELECT customer_id, coalesce(segment_id, -1) AS segment_id, squared_distance
FROM all_customers LEFT JOIN nearest_centres USING (customer_id)
