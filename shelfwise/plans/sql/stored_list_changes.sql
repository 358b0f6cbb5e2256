WITH numbered AS (
  SELECT model_name, customer_id,
         list_filter(article_ids, lambda id, place: id IS NOT NULL AND list_position(article_ids, id) = place) AS ids,
         row_number() OVER (PARTITION BY model_name, customer_id ORDER BY created_at DESC, list_id DESC) AS age
  FROM served_lists
), last_two AS (
  SELECT model_name, customer_id, count(*) = 1 AS is_first,
         coalesce(any_value(ids) FILTER (age = 2), []) AS older, coalesce(any_value(ids) FILTER (age = 1), []) AS newer
  FROM numbered GROUP BY model_name, customer_id
), compared AS (
  SELECT *, [id FOR id IN newer IF list_contains(older, id)] AS kept_ids, greatest(len(older), len(newer)) AS longer
  FROM last_two
)
SELECT model_name, customer_id,
       CASE WHEN is_first THEN 'added' WHEN older = newer THEN 'unchanged'
            WHEN list_sort(older) = list_sort(newer) THEN 'reordered' ELSE 'changed' END AS status,
       kept_ids,
       [id FOR id IN newer IF NOT list_contains(older, id)] AS added_ids,
       [id FOR id IN older IF NOT list_contains(newer, id)] AS dropped_ids,
       if(longer = 0, 1,
          coalesce(list_sum([1 / log2(1 + greatest(list_position(older, id), list_position(newer, id))) FOR id IN kept_ids]), 0)
            / list_sum([1 / log2(1 + place) FOR place IN generate_series(1, longer)])) AS similarity
FROM compared
