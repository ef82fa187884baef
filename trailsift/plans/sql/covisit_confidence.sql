-- uses: basket_contents image_baskets
SELECT image, count(*) AS n, count(*) FILTER (has_anchor) AS n_with_anchor,
       n_with_anchor / n AS confidence
FROM basket_contents JOIN image_baskets USING (client)
WHERE image <> 'primary-news-1.jpg'
GROUP BY image
HAVING n_with_anchor > 0
