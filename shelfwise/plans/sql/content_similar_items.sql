-- uses: tfidf_vectors
SELECT article_id,
       CAST(row_number() OVER (PARTITION BY article_id ORDER BY CAST(printf('%.8e', score) AS DOUBLE) DESC, neighbor_id) AS INT) AS rank,
       neighbor_id, score
FROM (SELECT a.article_id, b.article_id AS neighbor_id, sum(a.weight * b.weight) AS score
      FROM tfidf_vectors a JOIN tfidf_vectors b ON a.term = b.term AND a.article_id <> b.article_id
      GROUP BY ALL)
QUALIFY rank <= 50
