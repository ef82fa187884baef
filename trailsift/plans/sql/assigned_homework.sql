-- uses: roster_lines homework
SELECT cohort, class_id, student_id, assignment_count, unnest(assignment_ids) AS assignment_id
FROM roster_lines JOIN homework USING (cohort, homework_id)
