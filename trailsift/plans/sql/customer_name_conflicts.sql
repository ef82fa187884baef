-- uses: typed_orders
WITH spellings AS (
    SELECT customer_key, name, count(*) AS uses
    FROM typed_orders
    WHERE order_year < 1996
    GROUP BY ALL
)
SELECT customer_key, count(*) AS n_names, sum(uses)::BIGINT AS n,
       first(name ORDER BY uses DESC, name) AS main_name,
       sum(uses) >= 25 AND max(uses) < 25 AS hidden
FROM spellings
GROUP BY customer_key
HAVING count(*) > 1
