WITH x AS (
  SELECT o_custkey,
    arg_max({'p': o_totalprice, 'd': o_orderdate}, (o_totalprice, -epoch_us(o_orderdate), -o_orderkey)) FILTER (WHERE o_totalprice IS NOT NULL) AS hi,
    arg_min({'p': o_totalprice, 'd': o_orderdate}, (o_totalprice, epoch_us(o_orderdate), o_orderkey)) FILTER (WHERE o_totalprice IS NOT NULL) AS lo
  FROM orders GROUP BY o_custkey)
SELECT o_custkey, hi.p AS max_price, date_trunc('month', hi.d)::DATE AS max_month,
  lo.p AS min_price, date_trunc('month', lo.d)::DATE AS min_month FROM x
