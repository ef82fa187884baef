-- uses: typed_orders
SELECT customer_key, name, count(*) AS n
FROM typed_orders
WHERE order_year < 1996
GROUP BY ALL
HAVING count(*) >= 25
