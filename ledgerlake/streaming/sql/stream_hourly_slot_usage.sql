SELECT date_trunc('hour', period_start AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
  (date_trunc('hour', period_start AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
  reservation_id, sum(coalesce(period_slot_ms, 0)) / 3600000.0 AS avg_slots, count(*) AS rows
FROM job_periods GROUP BY ALL
