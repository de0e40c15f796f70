WITH s AS (SELECT service, project_id, sum(cost) AS cost FROM billing_lines
           WHERE project_id IS NOT NULL AND (usage_start_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2026-09-01' AND DATE '2026-09-30' GROUP BY 1, 2)
SELECT service, row_number() OVER (PARTITION BY service ORDER BY cost DESC, project_id)::INT AS rank, project_id FROM s
