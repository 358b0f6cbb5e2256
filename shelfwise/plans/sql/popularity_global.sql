-- uses: overall_popularity
SELECT article_id, coalesce(score, 0) AS score, rank FROM overall_popularity FULL JOIN articles USING (article_id)
