-- uses: assigned_values = newcomer_values, nearest_centres
SELECT * FROM nearest_centres
