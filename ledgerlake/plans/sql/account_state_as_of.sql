WITH f AS (SELECT DISTINCT * FROM account_changes WHERE recordstamp <= TIMESTAMPTZ '2026-09-20 00:00:00+00'),
l AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY recordstamp DESC, change_seq DESC) rn FROM f)
SELECT account_id, recordstamp, change_seq, balance, status, account_name, region_code
FROM l WHERE rn = 1 AND coalesce(operation_flag, 'I') <> 'D'
