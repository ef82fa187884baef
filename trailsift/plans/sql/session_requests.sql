-- uses: requests
WITH paused AS (
    SELECT client, request_time, image, url,
           epoch(request_time)
               - lag(epoch(request_time)) OVER (PARTITION BY client ORDER BY request_time) AS pause
    FROM requests
    WHERE request_time IS NOT NULL
)
SELECT client, request_time, image, url,
       count(*) FILTER (pause > 1800) OVER (PARTITION BY client ORDER BY request_time) AS session_no
FROM paused
