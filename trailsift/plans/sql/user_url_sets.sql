-- uses: visits
SELECT client, list(url_id ORDER BY url_id) AS url_ids, count(*)::INTEGER AS n_urls
FROM visits
GROUP BY client
HAVING count(*) > 10
