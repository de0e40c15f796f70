SELECT member_token, snapshot_date, customer_id, is_test_account, is_email_purged, is_do_not_sell, last_access_ts
FROM member_profile WHERE snapshot_date = DATE '2026-10-01'
