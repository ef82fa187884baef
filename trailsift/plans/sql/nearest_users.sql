-- uses: user_overlaps
WITH neighbours AS (
    SELECT user_a AS client, user_b AS neighbour, jaccard FROM user_overlaps WHERE jaccard >= 0.5
    UNION ALL
    SELECT user_b, user_a, jaccard FROM user_overlaps WHERE jaccard >= 0.5
)
SELECT *,
       (row_number() OVER (PARTITION BY client ORDER BY jaccard DESC, neighbour))::INTEGER
           AS position
FROM neighbours
QUALIFY position <= 5
