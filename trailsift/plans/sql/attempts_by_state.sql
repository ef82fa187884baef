-- The numbered attempts of the whole log, of its part filed before May, and of its parts submitted
-- before 1 April, May and June.
-- uses: submissions
WITH states AS (
    SELECT 'whole' AS state, * FROM submissions
    UNION ALL
    SELECT 'filed before May', * FROM submissions WHERE file_date < make_date(cohort, 5, 1)
    UNION ALL
    SELECT as_of::VARCHAR, * EXCLUDE (as_of)
    FROM (SELECT *, make_date(cohort, unnest([4, 5, 6]), 1) AS as_of FROM submissions)
    WHERE submit_time < as_of
), numbered AS (
    SELECT state, cohort, student_id, assignment_id,
           (row_number() OVER (history ORDER BY submit_time, submission_id, grade))::INTEGER
               AS attempt_no,
           submission_id, submit_time, grade,
           grade >= 90 OR grade = max(grade) OVER history AS is_good
    FROM states
    WINDOW history AS (PARTITION BY state, cohort, student_id, assignment_id)
)
SELECT * EXCLUDE (is_good),
       max(grade) OVER (history ORDER BY attempt_no) AS best_so_far,
       date_diff('second', lag(submit_time) OVER (history ORDER BY attempt_no), submit_time)
           AS gap_seconds,
       attempt_no = min(attempt_no) FILTER (is_good) OVER history AS is_finishing
FROM numbered
WINDOW history AS (PARTITION BY state, cohort, student_id, assignment_id)
