-- uses: assigned_homework best_attempts histories typed_assignments
SELECT DISTINCT cohort, class_id, student_id, assignment_id,
       coalesce(n_submissions, 0) AS n_submissions, histories.best_grade,
       CASE WHEN first_grade IS NULL THEN 'missing'
            WHEN exercise_type IS DISTINCT FROM 'PROBLEM_TYPE_PROGRAMMING' THEN 'unranked'
            WHEN first_grade IN (0, 100) THEN 'suspect'
            ELSE 'ranked' END AS status
FROM assigned_homework
LEFT JOIN best_attempts USING (cohort, student_id, assignment_id)
LEFT JOIN histories USING (cohort, student_id, assignment_id)
LEFT JOIN typed_assignments USING (cohort, assignment_id)
