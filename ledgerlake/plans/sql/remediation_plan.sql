WITH c AS (SELECT DISTINCT project_id, dataset_id, table_name, column_name,
    CASE WHEN lower(column_name) LIKE '%email%' AND NOT lower(column_name) LIKE '%\_ind' ESCAPE '\' THEN 'email'
         WHEN lower(column_name) LIKE '%ip\_address%' ESCAPE '\' OR lower(column_name) = 'client_ip' THEN 'ip'
         WHEN lower(column_name) LIKE '%device%' OR lower(column_name) = 'idfa' THEN 'device'
         WHEN lower(column_name) LIKE '%birth%' THEN 'birth_date'
         WHEN lower(column_name) LIKE 'vendor\_%' ESCAPE '\' OR lower(column_name) LIKE 'experian%' THEN 'vendor' END AS category
  FROM column_catalog WHERE field_path = column_name),
f AS (SELECT * FROM c WHERE category IS NOT NULL)
SELECT project_id, dataset_id, table_name,
  CASE WHEN regexp_matches(table_name, '_[0-9]{8}$') AND strptime(right(table_name, 8), '%Y%m%d')::DATE < DATE '2026-09-01' THEN 'drop' ELSE 'scrub' END AS action,
  string_agg(column_name, ',' ORDER BY column_name) AS columns, string_agg(DISTINCT category, ',' ORDER BY category) AS categories
FROM f GROUP BY 1, 2, 3
