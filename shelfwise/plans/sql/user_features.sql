-- uses: behaviour, buyer_ages
WITH favorites AS (
  SELECT customer_id, section_name AS favorite_section
  FROM training_rows JOIN articles USING (article_id)
  WHERE section_name IS NOT NULL
  GROUP BY customer_id, section_name
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, section_name) = 1
)
SELECT * FROM behaviour LEFT JOIN favorites USING (customer_id) JOIN buyer_ages USING (customer_id)
