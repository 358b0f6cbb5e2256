-- uses: usable_vectors, tower_features
WITH inputs AS (
  SELECT entity, entity_id, coalesce(features, if(entity = 'customer', [0, 0, 0, 0, 0], [0, 0, 0, 0])) AS x
  FROM usable_vectors LEFT JOIN tower_features USING (entity, entity_id)
), units AS (
  SELECT tower AS entity, layer_no, unit_no, CAST(weights AS DOUBLE[]) AS w, CAST(bias AS DOUBLE) AS b FROM tower_units
), first_layer AS (
  SELECT entity, entity_id, list(greatest(b + list_dot_product(w, x), 0) ORDER BY unit_no) AS x
  FROM inputs JOIN units USING (entity) WHERE layer_no = 1 GROUP BY entity, entity_id
), second_layer AS (
  SELECT entity, entity_id, list(b + list_dot_product(w, x) ORDER BY unit_no) AS x
  FROM first_layer JOIN units USING (entity) WHERE layer_no = 2 GROUP BY entity, entity_id
), third_layer AS (
  SELECT entity, entity_id, list(b + list_dot_product(w, embedding || x) ORDER BY unit_no) AS x
  FROM second_layer JOIN usable_vectors USING (entity, entity_id) JOIN units USING (entity)
  WHERE layer_no = 3 GROUP BY entity, entity_id
)
SELECT entity, entity_id, [v / if(norm > 0, norm, 1) FOR v IN x] AS embedding
FROM (SELECT *, sqrt(list_dot_product(x, x)) AS norm FROM third_layer)
