-- uses: training_rows = streamed_rows, popular_lists
SELECT list_used AS age_group, rank, article_id, score FROM popular_lists WHERE rank <= 100
