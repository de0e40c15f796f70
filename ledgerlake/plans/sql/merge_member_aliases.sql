WITH p AS (SELECT DISTINCT ON (member_token, snapshot_date) * FROM member_profile),
t AS (SELECT member_token, alias_ids FROM p WHERE snapshot_date = DATE '2026-09-29'),
d AS (SELECT member_token, alias_ids FROM p WHERE snapshot_date = DATE '2026-10-01'),
j AS (SELECT coalesce(t.member_token, d.member_token) AS member_token, t.member_token AS tm, d.member_token AS dm,
        t.alias_ids AS ta, d.alias_ids AS da,
        list_filter(d.alias_ids, lambda x: NOT list_contains(coalesce(t.alias_ids, []), x)) AS fresh
      FROM t FULL OUTER JOIN d ON t.member_token = d.member_token)
SELECT member_token,
  CASE WHEN tm IS NULL THEN da
       WHEN dm IS NULL OR da IS NULL OR len(da) = 0 THEN ta
       ELSE list_concat(coalesce(ta, []), list_filter(fresh, lambda x, i: list_position(fresh, x) = i)) END AS alias_ids
FROM j
