-- uses: roster_lines exams typed_assignments best_attempts
SELECT cohort, class_id, student_id, exam_id, exercise_type,
       best_grade::DECIMAL(18, 0) * CASE exercise_type WHEN 'PROBLEM_TYPE_PROGRAMMING' THEN 0.1
                                                       WHEN 'PROBLEM_TYPE_SINGLE_CHOICE' THEN 0.01
                                                       ELSE 10000.0 END AS points
FROM (SELECT cohort, class_id, student_id, unnest(exam_ids) AS exam_id FROM roster_lines)
JOIN (SELECT cohort, exam_id, unnest(assignment_ids) AS assignment_id FROM exams WHERE NOT is_mock)
    USING (cohort, exam_id)
JOIN typed_assignments USING (cohort, assignment_id)
JOIN best_attempts USING (cohort, student_id, assignment_id)
