WITH j AS (SELECT DISTINCT ON (job_id) * FROM job_runs),
t AS (SELECT *, list_filter(labels, lambda l: l.key = 'dag_id')[1].value AS task FROM j)
SELECT task, job_id, state, CASE WHEN error_result IS NOT NULL THEN 'failed' ELSE lower(state) END AS status,
  round(date_diff('millisecond', start_time, end_time) / 60000.0, 2) AS minutes
FROM t WHERE task IS NOT NULL QUALIFY row_number() OVER (PARTITION BY task ORDER BY creation_time DESC, job_id DESC) = 1
