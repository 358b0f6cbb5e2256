-- uses: ranking_features, feature_names
SELECT customer_id, article_id, list(value ORDER BY feature_no) AS features
FROM (UNPIVOT ranking_features ON COLUMNS(* EXCLUDE (customer_id, article_id)) INTO NAME feature_name VALUE value)
JOIN feature_names USING (feature_name)
GROUP BY customer_id, article_id
