WITH j AS (SELECT DISTINCT ON (job_id) * FROM job_runs WHERE state = 'DONE' AND start_time IS NOT NULL AND end_time IS NOT NULL),
m AS (SELECT *, round(date_diff('millisecond', start_time, end_time) / 60000.0, 2) AS minutes FROM j)
SELECT job_id, user_email, round(coalesce(total_bytes_billed, 0) / 1099511627776.0 * 6.25, 2) AS cost, minutes,
  CASE WHEN minutes = 0 OR total_slot_ms IS NULL THEN 0.0 ELSE total_slot_ms / (minutes * 60000) END AS slots,
  trim(regexp_replace(query, '\s+', ' ', 'g')) AS query_line
FROM m
