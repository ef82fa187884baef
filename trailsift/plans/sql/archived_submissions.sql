-- uses: record_files course_times
SELECT cohort, id AS submission_id, lines[1] AS student_id, lines[2] AS assignment_id,
       utc AS submit_time,
       try_cast(regexp_extract(lines[5], '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INTEGER)
           AS grade
FROM record_files JOIN course_times ON written = lines[3]
WHERE kind = 'submission' AND grade IS NOT NULL
