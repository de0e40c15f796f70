WITH c AS (SELECT DISTINCT project_id, dataset_id, table_name, column_name,
    CASE WHEN lower(column_name) LIKE '%email%' AND NOT lower(column_name) LIKE '%\_ind' ESCAPE '\' THEN 'email'
         WHEN lower(column_name) LIKE '%ip\_address%' ESCAPE '\' OR lower(column_name) = 'client_ip' THEN 'ip'
         WHEN lower(column_name) LIKE '%device%' OR lower(column_name) = 'idfa' THEN 'device'
         WHEN lower(column_name) LIKE '%birth%' THEN 'birth_date'
         WHEN lower(column_name) LIKE 'vendor\_%' ESCAPE '\' OR lower(column_name) LIKE 'experian%' THEN 'vendor' END AS category
  FROM column_catalog WHERE field_path = column_name),
t AS (SELECT project_id, dataset_id, table_name, arg_max({'s': size_bytes}, snapshot_date).s AS size_bytes
      FROM table_catalog GROUP BY 1, 2, 3)
SELECT c.project_id, c.dataset_id, c.table_name, column_name, category, t.size_bytes
FROM c LEFT JOIN t USING (project_id, dataset_id, table_name) WHERE category IS NOT NULL
