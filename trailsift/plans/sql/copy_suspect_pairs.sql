-- uses: programming_histories
WITH perfect AS (
    SELECT *, count(*) OVER (PARTITION BY cohort, student_id) AS n
    FROM programming_histories
    WHERE first_grade = 100
)
SELECT cohort, a.student_id AS student_a, b.student_id AS student_b, count(*) AS n_together,
       a.n AS n_a, b.n AS n_b, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM perfect a JOIN perfect b USING (cohort, assignment_id)
WHERE a.student_id < b.student_id AND abs(epoch(a.first_time) - epoch(b.first_time)) <= 600
GROUP BY cohort, a.student_id, b.student_id, a.n, b.n
HAVING count(*) >= 3
