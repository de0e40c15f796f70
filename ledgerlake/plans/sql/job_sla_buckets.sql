WITH j AS (SELECT DISTINCT ON (job_id) *, (epoch_us(end_time) - epoch_us(creation_time)) / 60000000.0 AS m
           FROM job_runs WHERE creation_time IS NOT NULL AND end_time IS NOT NULL)
SELECT project_id, count(*) FILTER (WHERE m <= 15) AS on_time, count(*) FILTER (WHERE m > 15 AND m <= 20) AS late,
  count(*) FILTER (WHERE m > 20) AS very_late FROM j GROUP BY project_id
