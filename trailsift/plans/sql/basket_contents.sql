-- uses: requests
SELECT DISTINCT client, image FROM requests WHERE image IS NOT NULL
