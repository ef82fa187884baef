-- uses: typed_orders
WITH years AS (
    SELECT customer_key, name, order_year, count(*) AS n,
           (sum(count(*)) OVER (PARTITION BY customer_key, name ORDER BY order_year))::BIGINT
               AS n_to_date
    FROM typed_orders
    GROUP BY customer_key, name, order_year
)
SELECT *, n_to_date >= 25 AS is_frequent FROM years
