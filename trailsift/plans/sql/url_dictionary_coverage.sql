-- uses: requests url_lookup
SELECT url, url_id, count(client) AS n_hits, count(DISTINCT client) AS n_clients
FROM url_lookup FULL JOIN (SELECT * FROM requests WHERE url IS NOT NULL) USING (url)
GROUP BY ALL
