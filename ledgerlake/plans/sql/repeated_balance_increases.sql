WITH d AS (SELECT DISTINCT * FROM account_changes WHERE balance IS NOT NULL),
l AS (SELECT account_id, balance, lag(balance) OVER (PARTITION BY account_id ORDER BY recordstamp, change_seq) prev FROM d)
SELECT account_id, count(*) FILTER (WHERE balance > prev) AS rises FROM l GROUP BY account_id
HAVING count(*) FILTER (WHERE balance > prev) >= 3
