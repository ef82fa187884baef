-- uses: basket_contents
WITH sized AS (
    SELECT client, image, count(*) OVER (PARTITION BY image) AS n FROM basket_contents
)
SELECT a.image, a.n, b.image AS other, b.n AS n_other, count(*) AS n_both
FROM sized a JOIN sized b ON a.client = b.client AND a.image <> b.image
GROUP BY ALL
