WITH d AS (SELECT DISTINCT * FROM account_changes),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY recordstamp DESC, change_seq DESC) = 1)
SELECT account_id, recordstamp, change_seq, balance, status, account_name, region_code FROM l WHERE coalesce(operation_flag, 'I') <> 'D'
