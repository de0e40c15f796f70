SELECT date_trunc('hour', period_start AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, reservation_id, project_id, job_type, user_email,
  sum(coalesce(period_slot_ms, 0)) / 3600000.0 AS avg_slots, count(DISTINCT job_id) AS jobs
FROM job_periods WHERE statement_type IS NULL OR statement_type <> 'SCRIPT'
GROUP BY ALL
