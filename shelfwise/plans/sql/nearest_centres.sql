-- uses: assigned_values = behaviour_values, behaviour_scaling
WITH coordinates AS (
  SELECT segment_id, name[3:] AS feature_name, coordinate
  FROM (UNPIVOT segment_centres ON COLUMNS('^z_') INTO NAME name VALUE coordinate)
)
SELECT *
FROM (SELECT customer_id, segment_id, sum(pow((value - mean) / deviation - coordinate, 2)) AS squared_distance
      FROM assigned_values JOIN behaviour_scaling USING (feature_name) JOIN coordinates USING (feature_name)
      GROUP BY customer_id, segment_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY CAST(printf('%.8e', squared_distance) AS DOUBLE), segment_id) = 1
