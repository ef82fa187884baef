-- uses: session_requests
WITH views AS (
    SELECT DISTINCT client, session_no, request_time, split_part(url, '?', 1) AS page
    FROM session_requests
    WHERE ends_with(page, '/') OR ends_with(page, '.html')
), moves AS (
    SELECT client, page,
           lead(page, 1, '') OVER (PARTITION BY client, session_no ORDER BY request_time, page)
               AS next_page
    FROM views
)
SELECT page, next_page, count(*) AS n_moves, count(DISTINCT client) AS n_clients,
       count(*) / sum(count(*)) OVER (PARTITION BY page) AS probability
FROM moves
GROUP BY page, next_page
