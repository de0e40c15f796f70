WITH d AS (SELECT DISTINCT * FROM account_changes),
l AS (SELECT *, coalesce(operation_flag = 'D', FALSE) AS isd,
        lag(coalesce(operation_flag = 'D', FALSE)) OVER w AS pd, lag(balance) OVER w AS pb, lag(status) OVER w AS ps,
        lag(account_name) OVER w AS pn, lag(region_code) OVER w AS pr, row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY account_id ORDER BY recordstamp, change_seq)),
o AS (SELECT *, NOT isd AND (rn = 1 OR pd OR balance IS DISTINCT FROM pb OR status IS DISTINCT FROM ps
        OR account_name IS DISTINCT FROM pn OR region_code IS DISTINCT FROM pr) AS opens FROM l),
e AS (SELECT *, lead(recordstamp) OVER (PARTITION BY account_id ORDER BY recordstamp, change_seq) AS valid_to FROM o WHERE opens OR isd)
SELECT account_id, recordstamp AS valid_from, change_seq AS from_seq, valid_to, valid_to IS NULL AS is_current,
  balance, status, account_name, region_code
FROM e WHERE opens
