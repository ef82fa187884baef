-- uses: basket_contents
SELECT client, list(image ORDER BY image) AS images, count(*)::INTEGER AS n_images,
       bool_or(image = 'primary-news-1.jpg') AS has_anchor
FROM basket_contents
GROUP BY client
