-- uses: user_url_sets
SELECT client, min(client) OVER same AS group_id, count(*) OVER same AS group_size, n_urls
FROM user_url_sets
WINDOW same AS (PARTITION BY url_ids)
QUALIFY group_size > 1
