WITH t AS (SELECT * FROM table_catalog WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_catalog) AND NOT deleted AND table_type = 'BASE TABLE'),
j AS (SELECT DISTINCT ON (job_id) * FROM job_runs WHERE creation_time >= TIMESTAMPTZ '2026-09-01 00:00:00+00' AND creation_time < TIMESTAMPTZ '2026-10-01 00:00:00+00'),
u AS (SELECT job_id, unnest(referenced_tables) AS x FROM j),
r AS (SELECT x.project_id AS project_id, x.dataset_id AS dataset_id, x.table_id AS table_name, count(DISTINCT job_id) AS reads_30d FROM u GROUP BY 1, 2, 3),
ds AS (SELECT project_id, dataset_id, sum(size_bytes)::BIGINT AS dataset_size_bytes FROM t GROUP BY 1, 2),
o AS (SELECT t.project_id, t.dataset_id, t.table_name, t.size_bytes,
        floor((epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00') - epoch_us(last_modified_time)) / 86400000000)::INT AS days_since_change,
        coalesce(reads_30d, 0) AS reads_30d, dataset_size_bytes
      FROM t LEFT JOIN r USING (project_id, dataset_id, table_name) JOIN ds USING (project_id, dataset_id))
SELECT * FROM o WHERE days_since_change >= 90 AND reads_30d = 0
