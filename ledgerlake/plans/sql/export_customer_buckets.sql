SELECT (((c_custkey % 10) + 10) % 10)::INT AS bucket, count(*) AS customers, min(c_custkey) AS first_key, max(c_custkey) AS last_key,
  count(c_name) AS named, sum(c_acctbal) AS balance
FROM customer GROUP BY 1
