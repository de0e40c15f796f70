WITH j AS (SELECT DISTINCT ON (job_id) * FROM job_runs WHERE job_type = 'QUERY' AND (statement_type IS NULL OR statement_type <> 'SCRIPT')),
g AS (SELECT user_email, (creation_time AT TIME ZONE 'UTC')::DATE AS run_date, count(*) AS jobs,
        sum(coalesce(total_bytes_billed, 0))::BIGINT AS bytes_billed,
        array_to_string(list_sort(list(DISTINCT project_id)), ', ') AS projects
      FROM j GROUP BY 1, 2)
SELECT user_email, run_date, jobs, bytes_billed, bytes_billed / 1099511627776.0 * 6.25 AS cost, projects FROM g
WHERE bytes_billed / 1099511627776.0 * 6.25 <> 0
