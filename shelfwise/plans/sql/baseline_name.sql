SELECT 'baseline' AS model_name
