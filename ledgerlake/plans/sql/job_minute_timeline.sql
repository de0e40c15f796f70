WITH j AS (SELECT DISTINCT ON (job_id) job_id, start_time, total_slot_ms,
             (epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS s
           FROM job_runs WHERE state = 'DONE' AND start_time IS NOT NULL AND end_time IS NOT NULL)
SELECT job_id, m::INT AS minute_no, start_time + to_microseconds((m - 1) * 60000000) AS minute_start,
  coalesce(total_slot_ms / (s * 1000.0), 0.0) AS avg_slots
FROM j, LATERAL (SELECT unnest(generate_series(1, ceil(s / 60.0)::BIGINT)) AS m) WHERE s > 0
