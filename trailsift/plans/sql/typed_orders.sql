WITH split AS (
    SELECT file_date, string_split(trim(line, E' \t\n\x0B\f\r'), '|') AS field FROM order_records
), typed AS (
    SELECT file_date,
           try_cast(regexp_extract(field[1], '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT)
               AS customer_key,
           field[2] AS name,
           field[4] AS order_date,
           try_cast(regexp_extract(left(field[4], -6), '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1)
               AS INTEGER) AS order_year
    FROM split
    WHERE len(field) = 4
)
SELECT * FROM typed WHERE customer_key IS NOT NULL AND order_year IS NOT NULL
