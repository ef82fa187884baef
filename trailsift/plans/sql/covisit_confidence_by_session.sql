-- uses: session_requests
WITH contents AS (
    SELECT DISTINCT client, session_no, image,
           bool_or(image = 'primary-news-1.jpg') OVER (PARTITION BY client, session_no)
               AS has_anchor
    FROM session_requests
    WHERE image IS NOT NULL
)
SELECT image, count(*) AS n, count(*) FILTER (has_anchor) AS n_with_anchor,
       n_with_anchor / n AS confidence
FROM contents
WHERE image <> 'primary-news-1.jpg'
GROUP BY image
HAVING n_with_anchor > 0
