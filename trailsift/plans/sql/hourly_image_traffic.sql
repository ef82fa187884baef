-- uses: requests
SELECT date_trunc('hour', request_time) AS hour_start, image, count(*) AS n_hits,
       count(DISTINCT client) AS n_clients
FROM requests
WHERE image IS NOT NULL AND request_time IS NOT NULL
GROUP BY ALL
