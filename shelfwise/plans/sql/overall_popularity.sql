-- uses: training_rows
SELECT article_id, score,
       CAST(row_number() OVER (ORDER BY CAST(printf('%.8e', score) AS DOUBLE) DESC, article_id) AS INT) AS rank
FROM (SELECT article_id, sum(exp(-days_ago / 30)) / max(sum(exp(-days_ago / 30))) OVER () AS score
      FROM training_rows GROUP BY article_id)
