-- uses: user_overlaps
SELECT user_a, user_b, n_common, n_union, jaccard
FROM user_overlaps
WHERE 5 * n_common >= 4 * n_union AND n_common < n_union
