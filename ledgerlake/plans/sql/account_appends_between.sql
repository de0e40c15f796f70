SELECT DISTINCT account_id, change_seq, balance, status, account_name, 'INSERT' AS change_type, recordstamp AS change_time
FROM account_changes
WHERE operation_flag = 'I' AND recordstamp >= TIMESTAMPTZ '2026-09-10 00:00:00+00' AND recordstamp < TIMESTAMPTZ '2026-09-17 00:00:00+00'
