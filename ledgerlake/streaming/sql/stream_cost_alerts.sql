SELECT DISTINCT ON (job_id) job_id, user_email, project_id, total_bytes_billed AS bytes_billed,
  round(total_bytes_billed / 1099511627776.0 * 6.25, 2) AS cost, end_time
FROM job_runs WHERE state = 'DONE' AND total_bytes_billed > 1099511627776
