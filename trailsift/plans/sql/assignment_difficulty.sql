-- uses: histories typed_assignments
SELECT cohort, assignment_id, exercise_type, count(*) AS n_students,
       avg((best_grade >= 90)::INTEGER) AS pass_rate, avg(first_grade) AS mean_first_grade,
       median(attempts_to_finish) AS median_attempts
FROM typed_assignments JOIN histories USING (cohort, assignment_id)
GROUP BY ALL
