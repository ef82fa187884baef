-- uses: assigned_homework ranks_by_state
SELECT state, cohort, student_id, class_id, sum(COLUMNS('^r_')) / assignment_count
FROM assigned_homework JOIN ranks_by_state USING (cohort, student_id, assignment_id)
GROUP BY state, cohort, student_id, class_id, assignment_count
