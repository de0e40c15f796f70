WITH touched AS (
  SELECT t.project_id, t.dataset_id, regexp_extract(t.table_id, '^[^$@]*') AS table_name, start_time
  FROM (SELECT start_time, unnest(referenced_tables) AS t FROM job_runs) WHERE start_time IS NOT NULL),
changed AS (
  SELECT project_id, dataset_id, table_name, last_modified_time FROM table_catalog
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_catalog) AND NOT deleted AND table_type = 'BASE TABLE'
    AND last_modified_time >= TIMESTAMPTZ '2026-09-02 00:00:00+00' AND last_modified_time < TIMESTAMPTZ '2026-10-01 00:00:00+00')
SELECT c.*, (SELECT max(start_time) FROM touched t WHERE t.project_id = c.project_id AND t.dataset_id = c.dataset_id
               AND t.table_name = c.table_name AND t.start_time < c.last_modified_time) AS last_job_start
FROM changed c
WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.project_id = c.project_id AND t.dataset_id = c.dataset_id AND t.table_name = c.table_name
                    AND t.start_time BETWEEN c.last_modified_time - INTERVAL 24 HOUR AND c.last_modified_time)
