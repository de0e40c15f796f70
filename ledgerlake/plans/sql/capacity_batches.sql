WITH RECURSIVE j AS (
  SELECT project_id, job_id, ceil(coalesce(total_bytes_billed, 0) / 1073741824.0)::BIGINT AS w,
    row_number() OVER (PARTITION BY project_id ORDER BY creation_time, job_id) AS rn
  FROM (SELECT DISTINCT ON (job_id) * FROM job_runs)),
r AS (
  SELECT project_id, rn, job_id, w, 1 AS batch_no, w AS total FROM j WHERE rn = 1
  UNION ALL
  SELECT j.project_id, j.rn, j.job_id, j.w,
    CASE WHEN r.total + j.w > 1000 THEN r.batch_no + 1 ELSE r.batch_no END,
    CASE WHEN r.total + j.w > 1000 THEN j.w ELSE r.total + j.w END
  FROM r JOIN j ON j.project_id = r.project_id AND j.rn = r.rn + 1)
SELECT project_id, batch_no::INT AS batch_no, count(*) AS jobs, sum(w)::BIGINT AS weight, arg_max(job_id, rn) AS last_job_id
FROM r GROUP BY 1, 2
