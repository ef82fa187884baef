-- uses: user_overlaps
WITH best AS (
    SELECT user_a, user_b, if(n_common = n_union, -1, jaccard) AS score
    FROM user_overlaps
    ORDER BY score DESC, user_a DESC, user_b DESC
    LIMIT 1000
)
SELECT user_a, user_b, score AS jaccard,
       (row_number() OVER (ORDER BY score DESC, user_a DESC, user_b DESC))::INTEGER AS position
FROM best
