SELECT DISTINCT ON (account_id, recordstamp, change_seq) * FROM account_changes
