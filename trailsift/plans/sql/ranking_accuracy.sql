-- uses: class_rankings exam_scores
WITH places AS (
    SELECT cohort, class_id,
           row_number() OVER (PARTITION BY cohort, class_id ORDER BY min(position)) AS guessed,
           row_number() OVER (PARTITION BY cohort, class_id ORDER BY exam_rank) AS actual
    FROM class_rankings JOIN exam_scores USING (cohort, class_id, student_id)
    GROUP BY cohort, class_id, student_id, exam_rank
), compared AS (
    SELECT *, (SELECT count(*) FROM places other
               WHERE other.cohort = own.cohort AND other.class_id = own.class_id
                 AND other.guessed < own.guessed AND other.actual > own.actual) AS overtaken
    FROM places own
)
SELECT cohort, class_id, count(*) AS n,
       1 - 6 * sum(pow(guessed - actual, 2)) / (pow(n, 3) - n) AS spearman,
       sum(overtaken)::BIGINT AS n_discordant,
       1 - 4 * n_discordant / (pow(n, 2) - n) AS kendall
FROM compared
GROUP BY cohort, class_id
HAVING n > 1
