-- uses: requests url_lookup
SELECT client, url_id, min(file_date) AS first_filed
FROM requests JOIN url_lookup USING (url)
GROUP BY ALL
