-- uses: image_pairs
SELECT image,
       (row_number() OVER (PARTITION BY image ORDER BY n_both DESC, n_other, other))::INTEGER
           AS position,
       other AS related_image, n_both, n_both / n AS share
FROM image_pairs
WHERE n_both >= 2
QUALIFY position <= 10
