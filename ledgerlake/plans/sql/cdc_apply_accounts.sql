WITH d AS (SELECT DISTINCT * EXCLUDE (load_ts) FROM account_changes),
pre AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY recordstamp DESC, change_seq DESC) rn
        FROM d WHERE recordstamp < TIMESTAMPTZ '2026-09-16 00:00:00+00'),
tgt AS (SELECT * EXCLUDE (rn) FROM pre WHERE rn = 1 AND coalesce(operation_flag, '') <> 'D'),
mark AS (SELECT max(recordstamp) m FROM tgt),
src0 AS (SELECT d.*, row_number() OVER (PARTITION BY account_id ORDER BY recordstamp DESC, change_seq DESC) rn
         FROM d, mark WHERE d.recordstamp >= mark.m),
src AS (SELECT * EXCLUDE (rn) FROM src0 WHERE rn = 1)
SELECT t.* FROM tgt t LEFT JOIN src s USING (account_id)
WHERE s.account_id IS NULL OR (s.operation_flag IS DISTINCT FROM 'D' AND s.operation_flag IS DISTINCT FROM 'U')
UNION ALL
SELECT s.* FROM src s JOIN tgt t USING (account_id) WHERE s.operation_flag = 'U'
UNION ALL
SELECT s.* FROM src s LEFT JOIN tgt t USING (account_id) WHERE t.account_id IS NULL AND coalesce(s.operation_flag, 'I') <> 'D'
