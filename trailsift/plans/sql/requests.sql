WITH split AS (
    SELECT file_date, line,
           list_filter(string_split(trim(line, E' \t\n\x0B\f\r'), ' '), lambda t: t <> '') AS tokens
    FROM access_log
), located AS (
    SELECT *,
           list_filter(tokens, lambda t: starts_with(t, '/'))[-1] AS path,
           regexp_extract(line, '^[^\[]*\[([^\]]*)\]', 1) AS stamp,
           CASE WHEN contains(line, '"GET') THEN instr(line, '"GET') + 5
                WHEN contains(line, '"POST') THEN instr(line, '"POST') + 6 END AS url_start,
           length(regexp_extract(line, '(?s)^(.*)HTTP', 1)) AS url_end
    FROM split
    WHERE len(tokens) >= 2
)
SELECT file_date,
       tokens[1] AS client,
       CASE WHEN regexp_full_match(stamp, '\d\d/[A-Z][a-z]{2}/\d{4}(:\d\d){3} [+-]\d\d[0-5]\d')
            THEN try_strptime(stamp[1:20], '%d/%b/%Y:%H:%M:%S')
                 - to_minutes((stamp[22] || '1')::INTEGER
                              * (60 * stamp[23:24]::INTEGER + stamp[25:26]::INTEGER))
       END AS request_time,
       path,
       CASE WHEN list_has_any(tokens, ['"GET', '"POST'])
                 AND contains(string_split(path, '/')[-1], '.jpg')
            THEN string_split(path, '/')[-1]
       END AS image,
       CASE WHEN url_end > url_start THEN substring(line, url_start, url_end - url_start) END AS url
FROM located
