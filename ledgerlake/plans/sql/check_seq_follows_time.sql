WITH d AS (SELECT DISTINCT * FROM account_changes),
l AS (SELECT recordstamp, lag(recordstamp) OVER (PARTITION BY account_id ORDER BY change_seq) prev FROM d)
SELECT 'seq_follows_time' AS "check", count(*) FILTER (WHERE recordstamp < prev) AS observed, 0::BIGINT AS expected,
       count(*) FILTER (WHERE recordstamp < prev) > 0 AS failed FROM l
