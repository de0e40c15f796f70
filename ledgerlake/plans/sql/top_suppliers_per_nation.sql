WITH r AS (SELECT l_suppkey, sum(l_extendedprice * (1 - l_discount)) AS revenue FROM lineitem GROUP BY 1),
s AS (SELECT n_name, s_suppkey, s_name, revenue, dense_rank() OVER (PARTITION BY n_name ORDER BY revenue DESC)::INT AS rank
      FROM supplier JOIN r ON s_suppkey = l_suppkey JOIN nation ON s_nationkey = n_nationkey)
SELECT * FROM s WHERE rank <= 3
