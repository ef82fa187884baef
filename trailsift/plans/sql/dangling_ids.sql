-- uses: record_files classes homework exams submissions
WITH links AS (
    SELECT cohort, 'class_homework' AS kind, homework_id AS missing_id FROM classes
    UNION ALL SELECT cohort, 'class_exam', unnest(exam_ids) FROM classes
    UNION ALL SELECT cohort, 'homework_assignment', unnest(assignment_ids) FROM homework
    UNION ALL SELECT cohort, 'exam_assignment', unnest(assignment_ids) FROM exams
    UNION ALL SELECT cohort, 'assignment_exercise', lines[1]
              FROM record_files WHERE kind = 'assignment'
    UNION ALL SELECT cohort, 'submission_assignment', assignment_id FROM submissions
), targets AS (
    SELECT * FROM record_files WHERE kind <> 'exercise' OR len(lines) >= 2
)
SELECT l.cohort, l.kind, missing_id, count(*) AS n_references
FROM links l
ANTI JOIN targets t
    ON t.cohort = l.cohort AND t.id = missing_id AND t.kind = split_part(l.kind, '_', 2)
GROUP BY ALL
