WITH t AS (SELECT *, CASE WHEN regexp_matches(table_name, '_[0-9]{8}$') THEN right(table_name, 8) END AS sfx
           FROM table_catalog WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_catalog) AND NOT deleted)
SELECT project_id, dataset_id, CASE WHEN sfx IS NOT NULL THEN left(table_name, length(table_name) - 9) ELSE table_name END AS family,
  bool_or(sfx IS NOT NULL) AS is_sharded, min(sfx) AS first_shard, max(sfx) AS last_shard, count(*) AS shards,
  sum(coalesce(size_bytes, 0))::BIGINT AS size_bytes
FROM t GROUP BY 1, 2, 3
