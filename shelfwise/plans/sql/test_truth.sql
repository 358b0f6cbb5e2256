-- uses: ground_truth
SELECT customer_id, article_id FROM ground_truth WHERE split = 'test'
