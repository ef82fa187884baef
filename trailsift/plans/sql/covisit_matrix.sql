-- uses: image_pairs image_baskets
SELECT image, other AS anchor, n_both, n_both / n AS confidence,
       n_both / n / (n_other / (SELECT count(*) FROM image_baskets)) AS lift
FROM image_pairs
WHERE n_both >= 5
