-- uses: requests
WITH contents AS (
    SELECT DISTINCT request_time::DATE AS day, client, image,
           bool_or(image = 'primary-news-1.jpg') OVER (PARTITION BY request_time::DATE, client)
               AS has_anchor
    FROM requests
    WHERE image IS NOT NULL AND request_time IS NOT NULL
)
SELECT day, image, count(*) AS n, count(*) FILTER (has_anchor) AS n_with_anchor,
       n_with_anchor / n AS confidence
FROM contents
WHERE image <> 'primary-news-1.jpg'
GROUP BY day, image
HAVING n_with_anchor > 0
