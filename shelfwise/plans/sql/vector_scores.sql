-- uses: usable_vectors
SELECT c.entity_id AS customer_id, a.entity_id AS article_id, list_dot_product(c.embedding, a.embedding) AS score
FROM usable_vectors c JOIN usable_vectors a ON c.entity = 'customer' AND a.entity = 'article'
