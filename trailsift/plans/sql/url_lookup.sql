WITH split AS (
    SELECT line_no,
           regexp_extract(trim(line, E' \t\n\x0B\f\r'), '(?s)^([+-]?\d+)[\t\n\v\f\r]* (.*)$',
                          ['id', 'url']) AS part
    FROM url_dictionary
)
SELECT part.url AS url, arg_max(try_cast(part.id AS BIGINT), line_no) AS url_id, count(*) AS n_lines
FROM split
WHERE try_cast(part.id AS BIGINT) IS NOT NULL
GROUP BY part.url
