WITH p AS (SELECT DISTINCT ON (member_token, snapshot_date) * FROM member_profile),
t AS (SELECT member_token, last_access_ts FROM p WHERE snapshot_date = DATE '2026-10-01'),
l AS (SELECT nullif(upper(trim(member_token)), '') AS member_token, max(event_ts) AS latest_login FROM member_activity
      WHERE lower(trim(event_type)) = 'login' AND nullif(upper(trim(member_token)), '') IS NOT NULL GROUP BY 1)
SELECT t.member_token,
  CASE WHEN l.latest_login IS NOT NULL AND (t.last_access_ts IS NULL OR l.latest_login > t.last_access_ts) THEN l.latest_login ELSE t.last_access_ts END AS last_access_ts,
  coalesce(l.latest_login IS NOT NULL AND (t.last_access_ts IS NULL OR l.latest_login > t.last_access_ts), FALSE) AS updated
FROM t LEFT JOIN l USING (member_token)
