-- uses: course_times
WITH split AS (
    SELECT cohort, file_date, string_split(line, E'\t') AS field,
           try_cast(regexp_extract(field[5], '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INTEGER)
               AS given
    FROM submission_log
)
SELECT cohort, file_date, field[1] AS submission_id, field[2] AS student_id,
       field[3] AS assignment_id, utc AS submit_time, coalesce(given, 0) AS grade,
       given IS NULL AS grade_coerced
FROM split JOIN course_times ON written = field[4]
WHERE len(field) >= 5
