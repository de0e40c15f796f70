WITH d AS (SELECT DISTINCT * FROM account_changes),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY recordstamp DESC, change_seq DESC) = 1),
e AS (SELECT count(*) AS n FROM l WHERE coalesce(operation_flag, 'I') <> 'D'),
o AS (SELECT count(*) AS n FROM (SELECT * FROM d WHERE recordstamp <= TIMESTAMPTZ '2026-10-01 00:00:00+00'
        QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY recordstamp DESC, change_seq DESC) = 1) WHERE coalesce(operation_flag, 'I') <> 'D')
SELECT 'live_account_count' AS "check", o.n AS observed, e.n AS expected, o.n <> e.n AS failed FROM o, e
