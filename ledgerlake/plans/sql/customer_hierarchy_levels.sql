WITH RECURSIVE e AS (
  SELECT 0::BIGINT AS node_id, NULL::BIGINT AS parent_id
  UNION ALL
  SELECT DISTINCT c_custkey, floor((c_custkey - 1) / 4)::BIGINT FROM customer WHERE c_custkey <> 0),
lv(node_id, level) AS (
  SELECT node_id, 1 FROM e WHERE parent_id IS NULL
  UNION ALL
  SELECT e.node_id, lv.level + 1 FROM e JOIN lv ON e.parent_id = lv.node_id)
SELECT e.node_id, e.parent_id, lv.level::INT AS level FROM e LEFT JOIN lv USING (node_id)
