-- uses: submissions archived_submissions
WITH versions AS (
    SELECT *, 'log' AS source FROM submissions
    UNION ALL BY NAME
    SELECT *, 'file' AS source FROM archived_submissions
)
SELECT cohort, submission_id, student_id, assignment_id, submit_time, grade, source,
       count(DISTINCT (student_id, assignment_id, submit_time, grade))
           OVER (PARTITION BY cohort, submission_id) > 1 AS conflicting
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY cohort, submission_id
    ORDER BY source, file_date DESC, submit_time DESC, grade DESC,
             student_id DESC, assignment_id DESC
) = 1
