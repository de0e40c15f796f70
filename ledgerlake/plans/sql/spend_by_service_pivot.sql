WITH b AS (SELECT * FROM billing_lines WHERE (usage_start_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2026-09-01' AND DATE '2026-09-30'),
g AS (SELECT project_id,
  coalesce(sum(cost) FILTER (WHERE service = 'Warehouse'), 0.0) AS warehouse,
  coalesce(sum(cost) FILTER (WHERE service = 'Object Storage'), 0.0) AS object_storage,
  coalesce(sum(cost) FILTER (WHERE service = 'Compute'), 0.0) AS compute,
  coalesce(sum(cost) FILTER (WHERE service = 'Stream Processing'), 0.0) AS stream_processing,
  coalesce(sum(cost) FILTER (WHERE service = 'Workflow Orchestration'), 0.0) AS workflow_orchestration,
  coalesce(sum(cost) FILTER (WHERE service = 'Networking'), 0.0) AS networking FROM b GROUP BY project_id)
SELECT *, warehouse + object_storage + compute + stream_processing + workflow_orchestration + networking AS total FROM g
