-- uses: programming_histories
SELECT cohort, student_id, count(*) AS n_histories,
       count(*) FILTER (first_grade = 100) AS n_first_100,
       count(*) FILTER (first_grade = 0) AS n_first_0,
       (n_first_100 + n_first_0) / n_histories AS suspect_share
FROM programming_histories
GROUP BY cohort, student_id
