WITH n AS (SELECT DISTINCT dataset_id, table_name FROM table_catalog),
j AS (SELECT DISTINCT ON (job_id) * FROM job_runs WHERE job_type = 'QUERY' AND query IS NOT NULL),
m AS (SELECT DISTINCT n.dataset_id, n.table_name, j.job_id, j.user_email, j.total_bytes_billed
      FROM n JOIN j ON contains(lower(j.query), lower(n.dataset_id || '.' || n.table_name)))
SELECT dataset_id, table_name, count(*) AS jobs, count(DISTINCT user_email) AS users,
  sum(coalesce(total_bytes_billed, 0))::BIGINT AS bytes_billed FROM m GROUP BY 1, 2
