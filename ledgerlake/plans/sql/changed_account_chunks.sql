WITH d AS (SELECT DISTINCT * FROM account_changes),
o AS (SELECT * FROM d WHERE recordstamp <= TIMESTAMPTZ '2026-09-20 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY recordstamp DESC, change_seq DESC) = 1),
n AS (SELECT * FROM d WHERE recordstamp <= TIMESTAMPTZ '2026-10-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY recordstamp DESC, change_seq DESC) = 1),
os AS (SELECT (row_number() OVER (ORDER BY account_id) - 1) // 1000 + 1 AS chunk_no, account_id, balance, status, account_name, region_code
       FROM o WHERE coalesce(operation_flag, 'I') <> 'D'),
ns AS (SELECT (row_number() OVER (ORDER BY account_id) - 1) // 1000 + 1 AS chunk_no, account_id, balance, status, account_name, region_code
       FROM n WHERE coalesce(operation_flag, 'I') <> 'D'),
oc AS (SELECT chunk_no, count(*) AS old_rows, min(account_id) AS old_min_key, max(account_id) AS old_max_key FROM os GROUP BY 1),
nc AS (SELECT chunk_no, count(*) AS new_rows, min(account_id) AS new_min_key, max(account_id) AS new_max_key FROM ns GROUP BY 1),
df AS (SELECT DISTINCT chunk_no FROM ((SELECT * FROM os EXCEPT ALL SELECT * FROM ns) UNION ALL (SELECT * FROM ns EXCEPT ALL SELECT * FROM os)))
SELECT coalesce(oc.chunk_no, nc.chunk_no)::BIGINT AS chunk_no, coalesce(old_rows, 0) AS old_rows, coalesce(new_rows, 0) AS new_rows,
  old_min_key, old_max_key, new_min_key, new_max_key,
  (df.chunk_no IS NOT NULL OR coalesce(old_rows, 0) <> coalesce(new_rows, 0)) AS changed
FROM oc FULL OUTER JOIN nc ON oc.chunk_no = nc.chunk_no LEFT JOIN df ON df.chunk_no = coalesce(oc.chunk_no, nc.chunk_no)
