-- uses: behaviour_values
SELECT feature_name, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
FROM behaviour_values
GROUP BY feature_name
