-- uses: rank_features student_profiles exam_scores training_set class_rankings
WITH records AS (
    SELECT cohort, 'submission_rank_features' AS stage, student_id FROM rank_features
    UNION ALL SELECT cohort, 'student_profiles', student_id FROM student_profiles
    UNION ALL SELECT cohort, 'exam_scores', student_id FROM exam_scores
    UNION ALL SELECT cohort, 'training_set', student_id FROM training_set
    UNION ALL SELECT cohort, 'predict_class_ranking', student_id FROM class_rankings
), stages(cohort, stage) AS (
    VALUES (2013, 'submission_rank_features'), (2013, 'student_profiles'), (2013, 'exam_scores'),
           (2013, 'training_set'), (2014, 'submission_rank_features'), (2014, 'student_profiles'),
           (2014, 'predict_class_ranking')
)
SELECT cohort, stage, count(student_id) AS n_rows, count(DISTINCT student_id) AS n_students
FROM stages LEFT JOIN records USING (cohort, stage)
GROUP BY ALL
