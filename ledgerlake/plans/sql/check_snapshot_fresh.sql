WITH a AS (SELECT count(*) AS n, count(*) FILTER (WHERE snapshot_date = DATE '2026-10-01') AS d, max(snapshot_date) AS m FROM member_profile)
SELECT 'not_empty' AS "check", n AS observed, 1::BIGINT AS expected, n < 1 AS failed FROM a
UNION ALL SELECT 'has_expected_day', d, 1, d < 1 FROM a
UNION ALL SELECT 'latest_day_is_expected', CASE WHEN m = DATE '2026-10-01' THEN 1 ELSE 0 END, 1, m IS DISTINCT FROM DATE '2026-10-01' FROM a
