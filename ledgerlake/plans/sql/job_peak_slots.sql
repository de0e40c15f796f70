WITH j AS (SELECT DISTINCT ON (job_id) * FROM job_runs WHERE stages IS NOT NULL AND len(stages) > 0 AND start_time IS NOT NULL AND end_time IS NOT NULL)
SELECT job_id,
  CASE WHEN date_diff('millisecond', start_time, end_time) = 0 THEN 0.0 ELSE total_slot_ms / date_diff('millisecond', start_time, end_time) END AS mean_slots,
  list_max(list_transform(list_filter(stages, lambda s: s.end_ms > s.start_ms), lambda s: s.slot_ms / (s.end_ms - s.start_ms))) AS peak_stage_slots,
  list_max(list_transform(stages, lambda s: s.parallel_inputs)) AS peak_parallel_inputs
FROM j
