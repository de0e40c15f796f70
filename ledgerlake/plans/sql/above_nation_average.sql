WITH t AS (SELECT c_custkey, c_nationkey, sum(o_totalprice) AS total FROM customer JOIN orders ON o_custkey = c_custkey GROUP BY 1, 2),
a AS (SELECT c_nationkey, avg(total) AS nation_avg FROM t GROUP BY 1)
SELECT c_custkey, t.c_nationkey, total, nation_avg FROM t JOIN a ON t.c_nationkey IS NOT DISTINCT FROM a.c_nationkey WHERE total > nation_avg
