WITH j AS (SELECT DISTINCT ON (job_id) * FROM job_runs
           WHERE state = 'DONE' AND job_type IN ('QUERY', 'LOAD', 'EXTRACT', 'COPY') AND start_time IS NOT NULL AND end_time IS NOT NULL)
SELECT job_id, project_id, user_email, job_type, (creation_time AT TIME ZONE 'UTC')::DATE AS run_date,
  hour(creation_time AT TIME ZONE 'UTC')::INT AS run_hour, dayofweek((creation_time AT TIME ZONE 'UTC')::DATE)::INT AS weekday,
  date_diff('millisecond', start_time, end_time) AS runtime_ms, date_diff('millisecond', creation_time, start_time) AS queue_ms,
  list_sort(list_distinct(list_filter(list_transform(referenced_tables, lambda t: t.project_id || '.' || t.dataset_id || '.' || t.table_id), lambda x: x IS NOT NULL))) AS tables,
  total_bytes_processed IS NULL AND total_slot_ms IS NULL AND error_result IS NULL AS is_cached,
  coalesce(total_bytes_billed, 0) / 1099511627776.0 * 6.25 AS cost,
  CASE WHEN date_diff('millisecond', start_time, end_time) = 0 OR total_slot_ms IS NULL THEN 0.0
       ELSE total_slot_ms / date_diff('millisecond', start_time, end_time) END AS avg_slots,
  error_result.code AS error_code
FROM j
