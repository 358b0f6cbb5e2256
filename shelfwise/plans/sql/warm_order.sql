-- uses: rule_based_candidates
SELECT customer_id, article_id, fused_score AS rank_score, source_list, fusion_rank AS place FROM rule_based_candidates
