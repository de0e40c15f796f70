SELECT project_id, (usage_start_time AT TIME ZONE 'UTC')::DATE AS usage_date, sum(cost) AS cost, count(*) AS line_count
FROM billing_lines GROUP BY 1, 2
