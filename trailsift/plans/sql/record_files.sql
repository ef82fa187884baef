WITH bodies AS (
    SELECT 'submission' AS kind, cohort, file_name, body FROM submission_files
    UNION ALL SELECT 'class', cohort, file_name, body FROM class_files
    UNION ALL SELECT 'homework', cohort, file_name, body FROM homework_files
    UNION ALL SELECT 'exam', cohort, file_name, body FROM exam_files
    UNION ALL SELECT 'assignment', cohort, file_name, body FROM assignment_files
    UNION ALL SELECT 'exercise', cohort, file_name, body FROM exercise_files
)
SELECT kind, cohort, file_name AS id, string_split(trim(body, E' \t\n\x0B\f\r'), E'\n') AS lines
FROM bodies
WHERE trim(body, E' \t\n\x0B\f\r') <> ''
