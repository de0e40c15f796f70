WITH p AS (SELECT DISTINCT ON (member_token, snapshot_date) * FROM member_profile)
SELECT member_token, removal_reason_code, is_test_account FROM p
WHERE snapshot_date = DATE '2026-10-01' AND NOT coalesce(removal_reason_code = '99', FALSE)
  AND member_token NOT IN (SELECT member_token FROM p WHERE snapshot_date = DATE '2026-09-30' AND is_test_account = 1)
