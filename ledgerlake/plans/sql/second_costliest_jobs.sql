WITH j AS (SELECT DISTINCT ON (job_id) project_id, job_id, user_email, total_bytes_billed / 1099511627776.0 * 6.25 AS cost
           FROM job_runs WHERE total_bytes_billed IS NOT NULL)
SELECT project_id, job_id, user_email, cost FROM j QUALIFY dense_rank() OVER (PARTITION BY project_id ORDER BY cost DESC) = 2
