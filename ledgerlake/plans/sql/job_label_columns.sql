WITH j AS (SELECT DISTINCT ON (job_id) * FROM job_runs)
SELECT job_id,
  list_filter(labels, lambda l: l.key = 'team')[1].value AS team,
  list_filter(labels, lambda l: l.key = 'env')[1].value AS env,
  list_filter(labels, lambda l: l.key = 'dag_id')[1].value AS dag_id,
  list_filter(labels, lambda l: l.key = 'task_id')[1].value AS task_id,
  list_filter(labels, lambda l: l.key = 'cost_center')[1].value AS cost_center,
  len(labels)::INT AS label_count
FROM j
