-- uses: submissions
SELECT DISTINCT cohort, submission_id, student_id, assignment_id, submit_time, grade
FROM submissions
