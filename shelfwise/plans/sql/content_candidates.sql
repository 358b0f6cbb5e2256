-- uses: content_ranking
SELECT * FROM content_ranking WHERE rank <= 50
