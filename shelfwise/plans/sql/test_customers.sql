-- uses: test_truth
SELECT customer_id, count(*) AS truth_size FROM test_truth GROUP BY customer_id
