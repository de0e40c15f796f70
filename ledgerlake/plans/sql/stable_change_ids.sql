WITH d AS (SELECT DISTINCT * FROM account_changes)
SELECT (row_number() OVER (ORDER BY account_id, change_seq) - 1)::BIGINT AS row_id, account_id, change_seq FROM d
