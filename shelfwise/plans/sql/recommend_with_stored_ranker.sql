-- uses: warm_order = ranker_order, final_lists
SELECT * EXCLUDE (n) FROM final_lists
UNION ALL
SELECT customer_id, rank, article_id, score, '', false
FROM audience JOIN overall_popularity ON rank <= n
WHERE NOT is_cold_start AND customer_id NOT IN (SELECT customer_id FROM rank_fusion)
