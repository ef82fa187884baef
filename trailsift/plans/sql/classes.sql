-- uses: record_files
SELECT cohort, id AS class_id, lines[1] AS class_name, lines[2] AS homework_id,
       list_filter(string_split(trim(lines[3], E' \t\n\x0B\f\r'), ' '), lambda e: e <> '')
           AS exam_ids,
       lines[4:] AS student_ids
FROM record_files
WHERE kind = 'class' AND len(lines) >= 3
