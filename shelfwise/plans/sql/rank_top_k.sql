-- uses: ranker_order
SELECT customer_id, place AS rank, article_id, rank_score, fusion_rank FROM ranker_order WHERE place <= 12
