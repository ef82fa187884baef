-- uses: classes
SELECT cohort, class_id, homework_id, exam_ids, unnest(student_ids) AS student_id,
       generate_subscripts(student_ids, 1) AS roster_place
FROM classes
