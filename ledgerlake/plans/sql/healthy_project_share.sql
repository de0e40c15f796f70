WITH j AS (SELECT DISTINCT ON (job_id) * FROM job_runs WHERE state = 'DONE'),
p AS (SELECT (creation_time AT TIME ZONE 'UTC')::DATE AS day, project_id,
        count(*) FILTER (WHERE error_result IS NULL) / count(*) AS ratio FROM j GROUP BY 1, 2)
SELECT day, count(*) AS projects, count(*) FILTER (WHERE ratio >= 0.75) AS healthy,
  count(*) FILTER (WHERE ratio >= 0.75) / count(*) AS share FROM p GROUP BY day
