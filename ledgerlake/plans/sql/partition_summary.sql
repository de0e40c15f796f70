WITH t AS (SELECT * FROM table_catalog WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_catalog) AND NOT deleted
           AND regexp_matches(table_name, '_[0-9]{8}$'))
SELECT project_id, dataset_id, left(table_name, length(table_name) - 9) AS "table", 'day' AS grain,
  min(right(table_name, 8)) AS first_partition, max(right(table_name, 8)) AS last_partition, count(*) AS partitions,
  sum(coalesce(active_logical_bytes, 0))::BIGINT AS active_bytes, sum(coalesce(long_term_logical_bytes, 0))::BIGINT AS long_term_bytes,
  (sum(coalesce(active_logical_bytes, 0)) + sum(coalesce(long_term_logical_bytes, 0)))::BIGINT AS total_bytes
FROM t GROUP BY 1, 2, 3
