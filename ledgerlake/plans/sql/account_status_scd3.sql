WITH d AS (SELECT DISTINCT * FROM account_changes WHERE coalesce(operation_flag, 'I') <> 'D' AND status IS NOT NULL),
cur AS (SELECT account_id, arg_max(status, (recordstamp, change_seq)) AS current_status FROM d GROUP BY 1),
j AS (SELECT d.*, current_status FROM d JOIN cur USING (account_id)),
prev AS (SELECT account_id, arg_max(status, (recordstamp, change_seq)) AS previous_status,
           arg_max(recordstamp, (recordstamp, change_seq)) AS pts, arg_max(change_seq, (recordstamp, change_seq)) AS pseq
         FROM j WHERE status <> current_status GROUP BY 1),
since AS (SELECT j.account_id, min(j.recordstamp) AS status_changed_at FROM j LEFT JOIN prev USING (account_id)
          WHERE prev.pts IS NULL OR j.recordstamp > prev.pts OR (j.recordstamp = prev.pts AND j.change_seq > prev.pseq) GROUP BY 1)
SELECT account_id, current_status, previous_status, status_changed_at FROM cur LEFT JOIN prev USING (account_id) LEFT JOIN since USING (account_id)
