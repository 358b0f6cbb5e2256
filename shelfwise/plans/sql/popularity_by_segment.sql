-- uses: training_rows, age_group
WITH sales AS (
  SELECT band, article_id, sum(exp(-days_ago / 30)) AS sales
  FROM training_rows LEFT JOIN age_group USING (customer_id)
  JOIN age_bands ON coalesce(age, 35) > above AND coalesce(age, 35) <= up_to
  GROUP BY band, article_id
)
SELECT band AS age_group, article_id, score,
       CAST(row_number() OVER (PARTITION BY band ORDER BY CAST(printf('%.8e', score) AS DOUBLE) DESC, article_id) AS INT) AS rank
FROM (SELECT band, article_id, sales / max(sales) OVER (PARTITION BY band) AS score FROM sales)
