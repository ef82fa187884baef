-- uses: visits similar_user_pairs_exact
WITH neighbours AS (
    SELECT user_a AS client, user_b AS neighbour, jaccard FROM similar_user_pairs_exact
    UNION ALL
    SELECT user_b, user_a, jaccard FROM similar_user_pairs_exact
), voted AS (
    SELECT n.client, v.url_id, count(*) AS votes, max(jaccard) AS best_jaccard
    FROM neighbours n JOIN visits v ON v.client = n.neighbour
    GROUP BY ALL
)
SELECT client,
       (row_number() OVER (PARTITION BY client ORDER BY votes DESC, best_jaccard DESC, url_id))
           ::INTEGER AS position,
       url_id, votes, best_jaccard
FROM voted ANTI JOIN visits USING (client, url_id)
QUALIFY position <= 10
