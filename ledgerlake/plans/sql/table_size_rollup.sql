WITH t AS (SELECT * FROM table_catalog WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_catalog) AND NOT deleted)
SELECT project_id, dataset_id, count(*) AS tables, sum(coalesce(row_count, 0))::BIGINT AS row_count,
  sum(coalesce(size_bytes, 0)) / 1e6 AS size_mb, sum(coalesce(size_bytes, 0)) / 1e9 AS size_gb, sum(coalesce(size_bytes, 0)) / 1e12 AS size_tb,
  min(creation_time) AS oldest_created, max(last_modified_time) AS newest_modified,
  floor((epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00') - epoch_us(min(creation_time))) / 86400000000)::INT AS max_age_days
FROM t GROUP BY 1, 2
