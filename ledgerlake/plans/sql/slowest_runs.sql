WITH c AS (SELECT DISTINCT ON (job_id) job_id, user_email, query, date_diff('millisecond', start_time, end_time) AS elapsed_ms
           FROM job_runs WHERE state = 'DONE' AND start_time IS NOT NULL AND end_time IS NOT NULL),
o AS (SELECT 'overall' AS scope, row_number() OVER (ORDER BY elapsed_ms DESC, job_id)::INT AS rank, job_id, user_email, elapsed_ms, query FROM c
      QUALIFY rank <= 20),
q AS (SELECT query FROM o WHERE rank = 1 AND query IS NOT NULL),
s AS (SELECT 'same_query' AS scope, row_number() OVER (ORDER BY elapsed_ms DESC, job_id)::INT AS rank, job_id, user_email, elapsed_ms
      FROM c WHERE query IN (SELECT query FROM q) QUALIFY rank <= 20)
SELECT scope, rank, job_id, user_email, elapsed_ms FROM o UNION ALL SELECT * FROM s
