-- uses: record_files
SELECT cohort, id AS homework_id, lines AS assignment_ids, len(lines)::INTEGER AS assignment_count
FROM record_files
WHERE kind = 'homework'
