WITH r AS (SELECT line_id, project_id, service, usage_start_time, cost, export_time FROM billing_lines
           WHERE export_time > TIMESTAMPTZ '2026-09-18 00:00:00+00')
SELECT r.*, (SELECT max(export_time) FROM r) AS next_mark FROM r
