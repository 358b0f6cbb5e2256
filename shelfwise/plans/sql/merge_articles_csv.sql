-- uses: csv_fields
WITH delivered AS (
  SELECT fields[1] AS article_id, arg_max(fields[2:], line_id) AS new
  FROM csv_fields WHERE dataset = 'articles' AND len(fields) = 4 AND fields[1] IS NOT NULL GROUP BY fields[1]
)
SELECT article_id, coalesce(new, old)[1] AS product_type_name, coalesce(new, old)[2] AS colour_group_name,
       coalesce(new, old)[3] AS section_name,
       CASE WHEN old IS NULL THEN 'inserted' WHEN coalesce(new, old) IS DISTINCT FROM old THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT article_id, [product_type_name, colour_group_name, section_name] AS old FROM articles)
FULL JOIN delivered USING (article_id)
