WITH d AS (SELECT DISTINCT * FROM account_changes WHERE balance IS NOT NULL AND coalesce(operation_flag, '') <> 'D'),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY recordstamp DESC, change_seq DESC) rn FROM d)
SELECT a.account_id, a.balance AS latest_balance, a.recordstamp AS latest_ts, b.balance AS previous_balance, b.recordstamp AS previous_ts
FROM r a LEFT JOIN r b ON a.account_id = b.account_id AND b.rn = 2 WHERE a.rn = 1
