WITH j AS (SELECT DISTINCT ON (job_id) * FROM job_runs),
e AS (SELECT *, CASE WHEN error_result IS NOT NULL THEN 'error' WHEN statement_type = 'CREATE_TABLE_AS_SELECT' THEN 'create'
          WHEN statement_type IN ('INSERT', 'MERGE', 'DELETE') THEN 'change' WHEN job_type = 'EXTRACT' THEN 'export' END AS event,
        CASE WHEN len(referenced_tables) > 0 THEN referenced_tables[len(referenced_tables)] END AS r FROM j)
SELECT job_id, event, creation_time, user_email, r.project_id AS project_id, r.dataset_id AS dataset_id,
  regexp_replace(regexp_replace(r.table_id, '\$.*$', ''), '@.*$', '') AS table_id
FROM e WHERE event IS NOT NULL
