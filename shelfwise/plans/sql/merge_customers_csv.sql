-- uses: csv_fields
WITH delivered AS (
  SELECT fields[1] AS customer_id, arg_max([try_cast(nullif(fields[2], 'NaN') AS DOUBLE)], line_id) AS new
  FROM csv_fields
  WHERE dataset = 'customers' AND len(fields) = 2 AND fields[1] IS NOT NULL
    AND regexp_full_match(coalesce(fields[2], 'NaN'), 'NaN|-?[0-9]+(\.[0-9]+)?')
  GROUP BY fields[1]
)
SELECT customer_id, coalesce(new, old)[1] AS age,
       CASE WHEN old IS NULL THEN 'inserted' WHEN coalesce(new, old) IS DISTINCT FROM old THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT customer_id, [CASE WHEN NOT isnan(age) THEN age END] AS old FROM customer_profiles)
FULL JOIN delivered USING (customer_id)
