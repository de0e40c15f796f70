WITH p AS (SELECT DISTINCT ON (member_token, snapshot_date) * FROM member_profile),
t AS (SELECT * FROM p WHERE snapshot_date = DATE '2026-09-30'), s AS (SELECT * FROM p WHERE snapshot_date = DATE '2026-10-01')
SELECT * FROM s UNION ALL SELECT t.* FROM t ANTI JOIN s USING (member_token)
