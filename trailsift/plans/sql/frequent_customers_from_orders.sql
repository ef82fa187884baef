SELECT c_custkey AS customer_key, c_name AS name, count(*) AS n
FROM orders JOIN customer ON o_custkey = c_custkey
WHERE o_orderdate < TIMESTAMP '1996-01-01'
GROUP BY ALL
HAVING count(*) >= 3
