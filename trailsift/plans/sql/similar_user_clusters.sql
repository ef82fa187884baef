-- uses: user_url_sets user_overlaps
WITH RECURSIVE links AS (
    SELECT user_a, user_b FROM user_overlaps WHERE 5 * n_common >= 4 * n_union
    UNION ALL
    SELECT user_b, user_a FROM user_overlaps WHERE 5 * n_common >= 4 * n_union
), reached(client, other) AS (
    SELECT client, client FROM user_url_sets
    UNION
    SELECT client, user_b FROM reached JOIN links ON other = user_a
)
SELECT client, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY client
