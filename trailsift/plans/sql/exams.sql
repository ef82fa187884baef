-- uses: record_files
SELECT cohort, id AS exam_id, lines[1] AS exam_name, lines[2:] AS assignment_ids,
       contains(lines[1], 'simualtion') OR contains(lines[1], '模拟') AS is_mock
FROM record_files
WHERE kind = 'exam'
