WITH d AS (SELECT DISTINCT * FROM account_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id, recordstamp ORDER BY change_seq DESC) rn FROM d)
SELECT account_id, recordstamp, change_seq, operation_flag, is_deleted, balance, status, account_name, region_code, load_ts
FROM r WHERE rn = 1
