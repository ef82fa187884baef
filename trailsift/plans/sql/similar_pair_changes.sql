-- uses: visits similar_user_pairs_exact
WITH sized AS (
    SELECT client, url_id, count(*) OVER (PARTITION BY client) AS n
    FROM visits
    WHERE first_filed <= (SELECT max(file_date) - 7 FROM access_log)
    QUALIFY n > 10
), earlier AS (
    SELECT a.client AS user_a, b.client AS user_b, count(*) AS shared,
           a.n + b.n - count(*) AS either
    FROM sized a JOIN sized b ON a.url_id = b.url_id AND a.client < b.client
    GROUP BY a.client, b.client, a.n, b.n
    HAVING 5 * shared >= 4 * either AND shared < either
)
SELECT user_a, user_b, shared / either AS old_jaccard, jaccard AS new_jaccard
FROM earlier FULL JOIN similar_user_pairs_exact USING (user_a, user_b)
WHERE coalesce(shared * n_union <> n_common * either, true)
