-- uses: model_lists
SELECT model_name, customer_id, generate_subscripts(article_ids, 1) AS place, unnest(article_ids) AS article_id
FROM model_lists
