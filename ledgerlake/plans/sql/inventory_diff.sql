WITH o AS (SELECT DISTINCT project_id, dataset_id, table_name FROM table_catalog WHERE snapshot_date = DATE '2026-09-28'),
n AS (SELECT DISTINCT project_id, dataset_id, table_name FROM table_catalog WHERE snapshot_date = DATE '2026-10-01')
SELECT coalesce(o.project_id, n.project_id) AS project_id, coalesce(o.dataset_id, n.dataset_id) AS dataset_id,
  coalesce(o.table_name, n.table_name) AS table_name,
  CASE WHEN n.table_name IS NULL THEN 'removed' WHEN o.table_name IS NULL THEN 'added' ELSE 'kept' END AS status
FROM o FULL OUTER JOIN n ON o.project_id = n.project_id AND o.dataset_id = n.dataset_id AND o.table_name = n.table_name
