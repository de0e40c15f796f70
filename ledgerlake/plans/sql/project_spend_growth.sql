WITH d AS (SELECT project_id, (usage_start_time AT TIME ZONE 'UTC')::DATE AS day, sum(cost) AS cost
           FROM billing_lines WHERE project_id IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, sum(cost) OVER (PARTITION BY project_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_cost,
        lag(cost) OVER (PARTITION BY project_id ORDER BY day) AS prev FROM d)
SELECT project_id, day, cost, running_cost, CASE WHEN prev <> 0 THEN (cost - prev) / prev * 100 END AS pct_change FROM w
