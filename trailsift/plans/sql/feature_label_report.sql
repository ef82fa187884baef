-- uses: training_set
WITH observations AS (
    SELECT * FROM training_set
    UNPIVOT (observed FOR feature IN (r_finish, r_first_grade, r_mean_grade, r_attempts, r_start,
                                      r_debug_time, r_second_grade))
)
SELECT cohort, feature, count(*) AS n, avg(observed) AS mean, stddev_pop(observed) AS stddev,
       CASE WHEN max(observed) - min(observed) > 1e-12 AND max(exam_score) > min(exam_score)
            THEN corr(observed, exam_score) END AS correlation
FROM observations
WHERE exam_score >= 0 AND exam_score < 10000
GROUP BY cohort, feature
