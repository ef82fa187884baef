-- uses: visits
WITH sized AS (
    SELECT client, url_id, count(*) OVER (PARTITION BY url_id) AS n FROM visits QUALIFY n > 10
), counted AS (
    SELECT a.url_id AS url_a, b.url_id AS url_b, count(*) AS n_common,
           a.n + b.n - count(*) AS n_union
    FROM sized a JOIN sized b ON a.client = b.client AND a.url_id < b.url_id
    GROUP BY a.url_id, b.url_id, a.n, b.n
)
SELECT *, n_common / n_union AS jaccard FROM counted WHERE 5 * n_common >= 4 * n_union
