-- uses: histories typed_assignments
SELECT histories.*, exercise_id
FROM histories JOIN typed_assignments USING (cohort, assignment_id)
WHERE exercise_type = 'PROBLEM_TYPE_PROGRAMMING'
