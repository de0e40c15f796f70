WITH j AS (SELECT DISTINCT ON (job_id) (creation_time AT TIME ZONE 'UTC')::DATE AS day, project_id, user_email,
             coalesce(total_bytes_billed, 0) AS b FROM job_runs),
p AS (SELECT day, project_id, sum(b)::BIGINT AS project_bytes FROM j GROUP BY 1, 2),
u AS (SELECT day, user_email, sum(b)::BIGINT AS user_bytes FROM j GROUP BY 1, 2),
pt AS (SELECT * FROM p QUALIFY project_bytes = max(project_bytes) OVER (PARTITION BY day)),
ut AS (SELECT * FROM u QUALIFY user_bytes = max(user_bytes) OVER (PARTITION BY day))
SELECT pt.day, project_id, project_bytes, user_email, user_bytes FROM pt JOIN ut USING (day)
