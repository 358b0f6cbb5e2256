-- uses: retrieved = age_group_lists, baseline_summary
SELECT * FROM baseline_summary
