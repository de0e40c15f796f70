WITH billed AS (
  SELECT project_id, (usage_start_time AT TIME ZONE 'UTC')::DATE AS usage_date, sum(cost) AS cost FROM billing_lines
  WHERE service = 'Warehouse' AND sku = 'Analysis' GROUP BY 1, 2),
users AS (
  SELECT project_id, (creation_time AT TIME ZONE 'UTC')::DATE AS usage_date, user_email, sum(total_bytes_billed) AS bytes_billed
  FROM (SELECT DISTINCT ON (job_id) * FROM job_runs)
  WHERE job_type = 'QUERY' AND statement_type IS DISTINCT FROM 'SCRIPT' GROUP BY 1, 2, 3 HAVING sum(total_bytes_billed) > 0)
SELECT b.project_id, b.usage_date, u.user_email, coalesce(u.bytes_billed, 0)::BIGINT AS bytes_billed,
  CASE WHEN u.user_email IS NULL THEN b.cost ELSE b.cost * u.bytes_billed / sum(u.bytes_billed) OVER (PARTITION BY b.project_id, b.usage_date) END AS charged_cost
FROM billed b LEFT JOIN users u ON u.project_id = b.project_id AND u.usage_date = b.usage_date
