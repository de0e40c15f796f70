SELECT period_start, count(DISTINCT job_id) FILTER (WHERE state = 'RUNNING') AS running_jobs,
  count(DISTINCT job_id) FILTER (WHERE state = 'PENDING') AS pending_jobs
FROM job_periods GROUP BY period_start HAVING count(DISTINCT job_id) FILTER (WHERE state = 'PENDING') > 0
