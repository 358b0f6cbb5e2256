WITH counts AS (
  SELECT article_id, term, count(*) AS tf
  FROM (SELECT article_id, unnest(regexp_extract_all(
                 lower(concat_ws(' ', product_type_name, colour_group_name, section_name)), '[\p{L}\p{N}_]{2,}')) AS term
        FROM articles)
  GROUP BY ALL
), vocabulary AS (
  SELECT term, ln((1 + (SELECT count(*) FROM articles)) / (1 + count(*))) + 1 AS idf
  FROM counts GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 5000
)
SELECT article_id, term, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY article_id)) AS weight
FROM counts JOIN vocabulary USING (term)
