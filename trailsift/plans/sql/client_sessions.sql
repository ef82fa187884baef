-- uses: session_requests
SELECT client, min(request_time) AS session_start, max(request_time) AS session_end,
       count(*) AS n_requests, count(image) AS n_image_hits,
       count(*) FILTER (image = 'primary-news-1.jpg') > 0 AS has_anchor
FROM session_requests
GROUP BY client, session_no
