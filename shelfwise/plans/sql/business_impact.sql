-- uses: segment_means
WITH ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY CAST(printf('%.8e', ap) AS DOUBLE) DESC, segment_id) AS INT) AS rank,
         CAST(100000 * users // sum(users) OVER () AS BIGINT) AS dau
  FROM segment_means
  QUALIFY rank <= 5
)
SELECT *, sum(monthly_revenue) OVER () AS total_revenue
FROM (SELECT segment_id, segment_label, rank, hit AS hit_rate, dau, dau * users_with_hit // users AS daily_hits,
             CAST(daily_hits * 30 * CASE split_part(segment_label, ': ', 2)
                    WHEN 'Power Buyers' THEN 0.05 * 45 WHEN 'Active Shoppers' THEN 0.04 * 35
                    WHEN 'Regular Buyers' THEN 0.03 * 30 WHEN 'Style Explorers' THEN 0.035 * 35
                    ELSE 0.025 * 25 END AS DOUBLE) AS monthly_revenue
      FROM ranked)
