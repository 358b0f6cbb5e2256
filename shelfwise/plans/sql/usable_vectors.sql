SELECT entity, entity_id, CAST(embedding AS DOUBLE[]) AS embedding
FROM (SELECT 'customer' AS entity, customer_id AS entity_id, embedding FROM customer_vectors
      UNION ALL
      SELECT 'article', article_id, embedding FROM article_vectors)
WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
