WITH days AS (SELECT unnest(generate_series(DATE '2026-09-01', DATE '2026-09-30', INTERVAL 1 DAY))::DATE AS day),
s AS (SELECT DISTINCT service FROM billing_lines),
c AS (SELECT (usage_start_time AT TIME ZONE 'UTC')::DATE AS day, service, sum(cost) AS cost FROM billing_lines GROUP BY 1, 2)
SELECT days.day, s.service, coalesce(c.cost, 0.0) AS cost FROM days CROSS JOIN s LEFT JOIN c ON c.day = days.day AND c.service = s.service
