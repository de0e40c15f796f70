WITH j AS (SELECT DISTINCT ON (job_id) * FROM job_runs),
r AS (SELECT job_id, user_email, creation_time, unnest(referenced_tables) AS t FROM j),
n AS (SELECT job_id, user_email, creation_time, t.project_id AS project_id, t.dataset_id AS dataset_id,
        regexp_replace(regexp_replace(t.table_id, '\$.*$', ''), '@.*$', '') AS table_id FROM r)
SELECT project_id, dataset_id, table_id, max(creation_time) AS last_read,
  arg_min(user_email, (-epoch_us(creation_time), user_email)) AS last_user, count(DISTINCT job_id) AS reads
FROM n GROUP BY 1, 2, 3
