SELECT member_token, snapshot_date, 0::BIGINT AS customer_id, is_test_account, is_email_purged, is_do_not_sell, removal_reason_code,
  created_ts, NULL::TIMESTAMPTZ AS last_access_ts, NULL::VARCHAR AS state_code, segment_codes
FROM member_profile
