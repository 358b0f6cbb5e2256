-- uses: overall_popularity, popularity_by_segment
SELECT 'all' AS list_used, rank, article_id, score FROM overall_popularity
UNION ALL
SELECT age_group, rank, article_id, score FROM popularity_by_segment
