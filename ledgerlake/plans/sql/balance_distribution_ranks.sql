WITH d AS (SELECT DISTINCT * FROM account_changes WHERE recordstamp <= TIMESTAMPTZ '2026-10-01 00:00:00+00'),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY recordstamp DESC, change_seq DESC) = 1),
s AS (SELECT account_id, balance FROM l WHERE coalesce(operation_flag, 'I') <> 'D' AND balance IS NOT NULL)
SELECT account_id, balance, percent_rank() OVER (ORDER BY balance) AS pct_rank, cume_dist() OVER (ORDER BY balance) AS cume_dist,
  ntile(4) OVER (ORDER BY balance, account_id)::INT AS quartile FROM s
