WITH r AS (SELECT job_type, project_id, job_id, min(period_start) FILTER (WHERE state = 'RUNNING') AS s,
             min(period_start) FILTER (WHERE state = 'DONE') AS e FROM job_periods GROUP BY 1, 2, 3)
SELECT job_type, project_id, count(*) AS runs, avg((epoch_us(e) - epoch_us(s)) / 1000000.0) AS mean_seconds
FROM r WHERE s IS NOT NULL AND e IS NOT NULL GROUP BY 1, 2
