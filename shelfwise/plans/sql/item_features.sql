-- uses: training_rows
SELECT *, CASE WHEN section_name IS NOT NULL
               THEN CAST(dense_rank() OVER (PARTITION BY section_name ORDER BY total_purchases DESC) AS INT)
          END AS section_popularity_rank
FROM articles
JOIN (SELECT article_id, count(*) AS total_purchases, count(DISTINCT customer_id) AS unique_buyers,
             (total_purchases - unique_buyers) / total_purchases AS repurchase_rate,
             CAST(max(days_ago) AS INT) AS days_since_first_purchase,
             CAST(min(days_ago) AS INT) AS days_since_last_purchase
      FROM training_rows GROUP BY article_id) USING (article_id)
