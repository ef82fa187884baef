-- uses: summaries_by_state typed_assignments
SELECT state, cohort, student_id, assignment_id,
       1 - (row_number() OVER (peers ORDER BY best_grade DESC, finish_time, attempts_to_finish,
                               student_id) - 1) / count(*) OVER peers AS r_finish,
       1 - (row_number() OVER (peers ORDER BY first_grade DESC, student_id) - 1)
           / count(*) OVER peers AS r_first_grade,
       1 - (row_number() OVER (peers ORDER BY mean_grade_to_finish DESC, student_id) - 1)
           / count(*) OVER peers AS r_mean_grade,
       1 - (row_number() OVER (peers ORDER BY attempts_to_finish, student_id) - 1)
           / count(*) OVER peers AS r_attempts,
       1 - (row_number() OVER (peers ORDER BY first_time, student_id) - 1)
           / count(*) OVER peers AS r_start,
       1 - (row_number() OVER (peers ORDER BY epoch(finish_time) - epoch(first_time),
                               student_id) - 1) / count(*) OVER peers AS r_debug_time,
       1 - (row_number() OVER (peers ORDER BY second_grade DESC, student_id) - 1)
           / count(*) OVER peers AS r_second_grade
FROM summaries_by_state JOIN typed_assignments USING (cohort, assignment_id)
WHERE first_grade NOT IN (0, 100) AND exercise_type = 'PROBLEM_TYPE_PROGRAMMING'
WINDOW peers AS (PARTITION BY state, cohort, assignment_id)
