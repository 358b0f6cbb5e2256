-- uses: model_names = baseline_name, model_lists = baseline_lists, evaluation_summary
SELECT * EXCLUDE (model_name) FROM evaluation_summary
