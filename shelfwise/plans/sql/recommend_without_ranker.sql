-- uses: final_lists
SELECT * EXCLUDE (n) FROM final_lists
