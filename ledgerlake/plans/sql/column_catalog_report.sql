WITH c AS (SELECT DISTINCT ON (project_id, dataset_id, table_name, field_path) *,
             CASE WHEN regexp_matches(table_name, '_[0-9]{8}$') THEN left(table_name, length(table_name) - 9) ELSE table_name END AS family
           FROM column_catalog),
newest AS (SELECT project_id, dataset_id, family, max(table_name) AS table_name FROM c GROUP BY 1, 2, 3),
k AS (SELECT c.* FROM c JOIN newest USING (project_id, dataset_id, family, table_name)),
m AS (SELECT project_id, dataset_id, table_name, min(field_path) FILTER (WHERE is_partitioning_column = 'YES') AS partition_column,
        string_agg(field_path, ',' ORDER BY clustering_ordinal_position, field_path) FILTER (WHERE clustering_ordinal_position IS NOT NULL) AS cluster_columns
      FROM k GROUP BY 1, 2, 3)
SELECT project_id, dataset_id, table_name, field_path,
  row_number() OVER (PARTITION BY project_id, dataset_id, table_name ORDER BY ordinal_position, field_path)::INT AS position,
  data_type, description, partition_column, coalesce(cluster_columns, '') AS cluster_columns
FROM k JOIN m USING (project_id, dataset_id, table_name)
