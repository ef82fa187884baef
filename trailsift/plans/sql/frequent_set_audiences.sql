-- uses: basket_contents
WITH RECURSIVE grown(images, clients) AS (
    SELECT [image], list(client) FROM basket_contents GROUP BY image HAVING count(*) >= 25
    UNION ALL
    SELECT list_append(images, image), list(client)
    FROM (SELECT images, unnest(clients) AS client FROM grown) JOIN basket_contents USING (client)
    WHERE image > images[-1]
    GROUP BY images, image
    HAVING count(*) >= 25
)
SELECT images, len(clients) AS n_clients FROM grown
