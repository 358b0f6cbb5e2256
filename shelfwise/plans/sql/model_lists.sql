SELECT model_name, customer_id, article_ids
FROM served_lists
QUALIFY row_number() OVER (PARTITION BY model_name, customer_id ORDER BY created_at DESC, list_id DESC) = 1
