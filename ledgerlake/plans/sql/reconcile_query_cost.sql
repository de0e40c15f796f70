WITH j AS (SELECT DISTINCT ON (job_id) * FROM job_runs WHERE job_type = 'QUERY'),
l AS (SELECT project_id, (creation_time AT TIME ZONE 'UTC')::DATE AS day, sum(coalesce(total_bytes_billed, 0) / 1099511627776.0 * 6.25) AS log_cost FROM j GROUP BY 1, 2),
b AS (SELECT project_id, (usage_start_time AT TIME ZONE 'UTC')::DATE AS day, sum(cost) AS billed_cost FROM billing_lines
      WHERE service = 'Warehouse' AND sku = 'Analysis' AND project_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(l.project_id, b.project_id) AS project_id, coalesce(l.day, b.day) AS day, coalesce(log_cost, 0.0) AS log_cost,
  coalesce(billed_cost, 0.0) AS billed_cost, coalesce(billed_cost, 0.0) - coalesce(log_cost, 0.0) AS diff
FROM l FULL OUTER JOIN b ON l.project_id = b.project_id AND l.day = b.day
