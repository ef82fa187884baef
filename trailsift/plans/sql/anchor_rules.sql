-- uses: frequent_set_audiences image_baskets
WITH counted AS (
    SELECT plain.images, plain.n_clients AS n, anchored.n_clients AS n_with_anchor
    FROM frequent_set_audiences anchored
    JOIN frequent_set_audiences plain
        ON plain.images = list_filter(anchored.images, lambda i: i <> 'primary-news-1.jpg')
    WHERE list_contains(anchored.images, 'primary-news-1.jpg')
    UNION ALL
    SELECT [], count(*), count(*) FILTER (has_anchor) FROM image_baskets
)
SELECT *, n_with_anchor / n AS confidence,
       n_with_anchor / n / (SELECT n_with_anchor / n FROM counted WHERE len(images) = 0) AS lift
FROM counted whole
WHERE len(images) > 0 AND NOT EXISTS (
    SELECT 1 FROM counted subset
    WHERE len(subset.images) < len(whole.images)
      AND list_has_all(whole.images, subset.images)
      AND subset.n_with_anchor * whole.n >= whole.n_with_anchor * subset.n
)
