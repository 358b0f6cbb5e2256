-- uses: cold_items, content_similar_items
SELECT * FROM content_similar_items WHERE rank <= 5 AND article_id IN (SELECT article_id FROM cold_items WHERE is_cold)
