-- uses: feature_names
SELECT feature_name, count(node_id) AS importance,
       CAST(row_number() OVER (ORDER BY count(node_id) DESC, feature_name) AS INT) AS rank
FROM feature_names LEFT JOIN (SELECT * FROM ranker_nodes WHERE NOT is_leaf) USING (feature_name)
GROUP BY feature_name
