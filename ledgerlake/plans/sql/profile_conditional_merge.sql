WITH p AS (SELECT DISTINCT ON (member_token, snapshot_date) * FROM member_profile),
t AS (SELECT * FROM p WHERE snapshot_date = DATE '2026-09-30'), s AS (SELECT * FROM p WHERE snapshot_date = DATE '2026-10-01')
SELECT member_token, snapshot_date, is_test_account, is_email_purged, is_do_not_sell, last_access_ts FROM s
WHERE member_token IN (SELECT member_token FROM t) AND is_email_purged <> 1
UNION ALL
SELECT member_token, snapshot_date, is_test_account, is_email_purged, is_do_not_sell, last_access_ts FROM s
WHERE member_token NOT IN (SELECT member_token FROM t) AND is_test_account = 0
UNION ALL
SELECT member_token, snapshot_date, is_test_account, is_email_purged, is_do_not_sell, last_access_ts FROM t
WHERE member_token NOT IN (SELECT member_token FROM s)
