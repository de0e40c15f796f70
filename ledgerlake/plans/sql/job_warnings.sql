WITH j AS (SELECT DISTINCT ON (job_id) * FROM job_runs)
SELECT (creation_time AT TIME ZONE 'UTC')::DATE AS run_date, count(*) AS jobs_with_insights,
  count(*) FILTER (WHERE list_contains(insights, 'SLOT_CONTENTION')) AS contention_jobs,
  count(*) FILTER (WHERE list_contains(insights, 'INSUFFICIENT_SHUFFLE_QUOTA')) AS shuffle_jobs,
  count(*) FILTER (WHERE list_contains(insights, 'INPUT_DATA_CHANGE')) AS input_change_jobs
FROM j WHERE len(insights) > 0 GROUP BY 1
