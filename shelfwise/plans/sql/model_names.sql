SELECT DISTINCT model_name FROM served_lists
