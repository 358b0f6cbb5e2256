-- uses: retrieved = recency_candidates, baseline_summary
SELECT * FROM baseline_summary
