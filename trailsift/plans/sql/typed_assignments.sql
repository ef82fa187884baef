-- uses: record_files course_times
SELECT a.cohort, a.id AS assignment_id, e.id AS exercise_id, e.lines[2] AS exercise_type,
       (SELECT utc FROM course_times WHERE written = a.lines[2]) AS start_time,
       (SELECT utc FROM course_times WHERE written = a.lines[3]) AS hard_due,
       (SELECT utc FROM course_times WHERE written = a.lines[4]) AS soft_due
FROM record_files a JOIN record_files e ON e.cohort = a.cohort AND e.id = a.lines[1]
WHERE a.kind = 'assignment' AND e.kind = 'exercise' AND len(e.lines) >= 2
