-- uses: interaction_confidence, tower_features
SELECT customer_idx, article_idx, c.features AS customer_features, coalesce(a.features, [0, 0, 0, 0]) AS article_features
FROM training_rows
JOIN interaction_confidence USING (customer_id, article_id)
JOIN tower_features c ON c.entity = 'customer' AND c.entity_id = customer_id
LEFT JOIN tower_features a ON a.entity = 'article' AND a.entity_id = article_id
