-- uses: nearest_centres, feature_names
SELECT segment_id, feature_name, 'Segment_' || segment_id AS segment_name, count(customer_id) AS users,
       count(customer_id) / greatest((SELECT count(*) FROM behaviour), 1) AS share,
       avg(value) AS mean_value, stddev_samp(value) AS sd_value
FROM segment_centres JOIN feature_names ON feature_no <= 5
LEFT JOIN (nearest_centres JOIN behaviour_values USING (customer_id)) USING (segment_id, feature_name)
GROUP BY segment_id, feature_name
