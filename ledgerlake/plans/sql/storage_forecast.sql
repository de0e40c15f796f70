WITH t AS (SELECT * FROM table_catalog WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_catalog) AND table_type = 'BASE TABLE'),
g AS (SELECT project_id, dataset_id,
  sum(CASE WHEN NOT deleted THEN coalesce(active_logical_bytes, 0) ELSE 0 END) AS al,
  sum(CASE WHEN NOT deleted THEN coalesce(long_term_logical_bytes, 0) ELSE 0 END) AS ll,
  sum(coalesce(active_physical_bytes, 0) + coalesce(time_travel_physical_bytes, 0)) AS ap_tt,
  sum(coalesce(long_term_physical_bytes, 0)) AS lp, sum(coalesce(active_physical_bytes, 0)) AS ap FROM t GROUP BY 1, 2),
c AS (SELECT *, al / 1073741824.0 * 0.02 + ll / 1073741824.0 * 0.01 AS logical_cost,
        ap_tt / 1073741824.0 * 0.04 + lp / 1073741824.0 * 0.02 AS physical_cost FROM g)
SELECT project_id, dataset_id, logical_cost, physical_cost, CASE WHEN ap <> 0 THEN al / ap END AS active_ratio,
  CASE WHEN lp <> 0 THEN ll / lp END AS long_term_ratio, CASE WHEN physical_cost < logical_cost THEN 'physical' ELSE 'logical' END AS cheaper
FROM c
