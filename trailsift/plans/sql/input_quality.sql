-- uses: typed_orders requests url_lookup submissions archived_submissions record_files
WITH texts AS (
    SELECT 'order_records' AS source, line AS content FROM order_records
    UNION ALL SELECT 'access_log', line FROM access_log
    UNION ALL SELECT 'url_dictionary', line FROM url_dictionary
    UNION ALL SELECT 'submission_log', line FROM submission_log
    UNION ALL SELECT 'submission_files', body FROM submission_files
    UNION ALL SELECT 'class_files', body FROM class_files
    UNION ALL SELECT 'homework_files', body FROM homework_files
    UNION ALL SELECT 'exam_files', body FROM exam_files
    UNION ALL SELECT 'assignment_files', body FROM assignment_files
    UNION ALL SELECT 'exercise_files', body FROM exercise_files
), accepted AS (
    SELECT 'order_records' AS source, count(*) AS n FROM typed_orders
    UNION ALL SELECT 'access_log', count(*) FROM requests
    UNION ALL SELECT 'url_dictionary', coalesce(sum(n_lines), 0)::BIGINT FROM url_lookup
    UNION ALL SELECT 'submission_log', count(*) FROM submissions
    UNION ALL SELECT 'submission_files', count(*) FROM archived_submissions
    UNION ALL
    SELECT kind || '_files', count(*)
    FROM record_files
    WHERE kind <> 'submission'
      AND len(lines) >= CASE kind WHEN 'class' THEN 3 WHEN 'exercise' THEN 2 ELSE 1 END
    GROUP BY kind
), sources AS (
    SELECT unnest(['order_records', 'access_log', 'url_dictionary', 'submission_log',
                   'submission_files', 'class_files', 'homework_files', 'exam_files',
                   'assignment_files', 'exercise_files']) AS source
)
SELECT sources.source, count(texts.source) AS n_rows, n_rows - count(content) AS n_null,
       n_rows - coalesce(any_value(n), 0) AS n_rejected, count(DISTINCT content) AS n_distinct
FROM sources
LEFT JOIN texts ON texts.source = sources.source
LEFT JOIN accepted ON accepted.source = sources.source
GROUP BY sources.source
