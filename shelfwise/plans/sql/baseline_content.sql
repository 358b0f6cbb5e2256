-- uses: retrieved = content_candidates, baseline_summary
SELECT * FROM baseline_summary
