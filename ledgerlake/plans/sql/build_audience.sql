WITH a AS (SELECT nullif(upper(trim(member_token)), '') AS t, lower(trim(event_type)) AS e, * FROM member_activity),
d AS (SELECT t FROM a WHERE t IS NOT NULL AND sub_code = 'main' AND e = 'click' AND event_date BETWEEN DATE '2026-08-02' AND DATE '2026-10-01'
      UNION
      SELECT t FROM a WHERE t IS NOT NULL AND sub_code = 'main' AND e = 'sub' AND event_status IN ('newopt', 'reopt', 'firstopt', 'reactopt')
        AND event_date BETWEEN DATE '2026-09-01' AND DATE '2026-10-01'),
p AS (SELECT DISTINCT ON (member_token, snapshot_date) * FROM member_profile),
today AS (SELECT * FROM p WHERE snapshot_date = DATE '2026-10-01' AND is_test_account = 0 AND is_email_purged = 0
          AND last_access_ts IS NOT NULL AND created_ts IS NOT NULL),
y AS (SELECT member_token, list_contains(string_split_regex(lower(trim(segment_codes)), '\s+'), 'vcust') AS v
      FROM p WHERE snapshot_date = DATE '2026-09-30')
SELECT today.member_token, last_access_ts, created_ts, CASE WHEN coalesce(y.v, FALSE) THEN 1 ELSE 0 END AS vcust_ind
FROM d JOIN today ON d.t = today.member_token LEFT JOIN y ON y.member_token = today.member_token
