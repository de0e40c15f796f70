SELECT o_custkey, count(*) AS orders_1996 FROM orders WHERE year(o_orderdate) = 1996 GROUP BY o_custkey
HAVING count(DISTINCT month(o_orderdate)) = 12
