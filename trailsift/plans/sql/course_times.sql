-- uses: record_files
WITH texts AS (
    SELECT string_split(line, E'\t')[4] AS written FROM submission_log
    UNION
    SELECT unnest(lines[2:4]) FROM record_files
), converted AS (
    SELECT written,
           CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:[0-5]\d')
                THEN try_strptime(written[1:19], '%Y-%m-%d %H:%M:%S')
                     - to_minutes((written[20] || '1')::INTEGER
                                  * (60 * written[21:22]::INTEGER + written[24:25]::INTEGER))
           END AS utc
    FROM texts
)
SELECT * FROM converted WHERE utc IS NOT NULL
