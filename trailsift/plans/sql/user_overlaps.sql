-- uses: visits user_url_sets
WITH sized AS (
    SELECT client, url_id, n_urls FROM visits JOIN user_url_sets USING (client)
)
SELECT a.client AS user_a, b.client AS user_b, a.n_urls AS n_a, b.n_urls AS n_b,
       count(*)::INTEGER AS n_common,
       (a.n_urls + b.n_urls - count(*))::INTEGER AS n_union,
       count(*) / (a.n_urls + b.n_urls - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.url_id = b.url_id AND a.client < b.client
GROUP BY a.client, b.client, a.n_urls, b.n_urls
