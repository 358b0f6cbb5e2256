-- uses: user_ranking_metrics, segment_assign
SELECT *, CASE WHEN segment_id = -1 THEN 'Unknown' ELSE 'Seg ' || segment_id || ': ' ||
            CASE WHEN CAST(printf('%.8e', mean_purchases) AS DOUBLE) >= 40 THEN 'Power Buyers'
                 WHEN CAST(printf('%.8e', mean_purchases) AS DOUBLE) >= 25 THEN 'Active Shoppers'
                 WHEN CAST(printf('%.8e', mean_purchases) AS DOUBLE) >= 15 THEN 'Regular Buyers'
                 WHEN CAST(printf('%.8e', mean_diversity) AS DOUBLE) >= 0.6 THEN 'Style Explorers'
                 ELSE 'Casual Shoppers' END END AS segment_label
FROM (SELECT segment_id, count(*) AS users, CAST(sum(hit) AS BIGINT) AS users_with_hit,
             coalesce(avg(purchase_count), 0) AS mean_purchases, coalesce(avg(color_diversity), 0) AS mean_diversity,
             avg(ap) AS ap, avg(ndcg) AS ndcg, avg(hit) AS hit, avg(recall) AS recall
      FROM user_ranking_metrics JOIN segment_assign USING (customer_id) LEFT JOIN behaviour USING (customer_id)
      WHERE model_name = 'live' AND k = 12
      GROUP BY segment_id)
