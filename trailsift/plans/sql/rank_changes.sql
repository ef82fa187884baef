-- uses: ranks_by_state
WITH ranks AS (
    SELECT *, [r_finish, r_first_grade, r_mean_grade, r_attempts, r_start, r_debug_time,
               r_second_grade] AS vector
    FROM ranks_by_state
), earlier AS (
    SELECT cohort, student_id, assignment_id, vector AS old_vector
    FROM ranks
    WHERE state = 'filed before May'
)
SELECT cohort, student_id, assignment_id,
       CASE WHEN old_vector IS NULL THEN 'insert' WHEN vector IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       COLUMNS('^r_')
FROM (SELECT * FROM ranks WHERE state = 'whole')
FULL JOIN earlier USING (cohort, student_id, assignment_id)
WHERE vector IS DISTINCT FROM old_vector
