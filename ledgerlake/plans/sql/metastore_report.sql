WITH t AS (SELECT * FROM table_catalog WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_catalog) AND NOT deleted),
c AS (SELECT DISTINCT ON (project_id, dataset_id, table_name, field_path) * FROM column_catalog),
cols AS (SELECT project_id, dataset_id, table_name, count(DISTINCT column_name) AS columns,
           min(field_path) FILTER (WHERE is_partitioning_column = 'YES') AS partition_column,
           count(*) FILTER (WHERE clustering_ordinal_position IS NOT NULL) AS cluster_columns,
           coalesce(string_agg(DISTINCT column_name, ',' ORDER BY column_name)
                    FILTER (WHERE regexp_matches(column_name, 'email|ip_address|birth', 'i')), '') AS matching_columns
         FROM c GROUP BY 1, 2, 3),
o AS (SELECT t.project_id, t.dataset_id, t.table_name,
        CASE WHEN starts_with(t.dataset_id, 'raw') THEN 'raw' WHEN starts_with(t.dataset_id, 'stg') THEN 'staging'
             WHEN starts_with(t.dataset_id, 'ext') THEN 'external' WHEN starts_with(t.dataset_id, 'mart') THEN 'mart'
             WHEN starts_with(t.dataset_id, 'gold') THEN 'gold' WHEN starts_with(t.dataset_id, 'ops') THEN 'operations'
             WHEN starts_with(t.dataset_id, 'sandbox') THEN 'sandbox' ELSE 'other' END AS layer,
        table_type, floor((epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00') - epoch_us(creation_time)) / 86400000000)::INT AS age_days,
        row_count, size_bytes, coalesce(columns, 0) AS columns, partition_column, coalesce(cluster_columns, 0) AS cluster_columns,
        matching_columns
      FROM t LEFT JOIN cols USING (project_id, dataset_id, table_name))
SELECT o.*, count(*) OVER (PARTITION BY project_id, dataset_id) AS dataset_tables FROM o
