WITH b AS (SELECT *, (usage_start_time AT TIME ZONE 'UTC')::DATE AS d FROM billing_lines
           WHERE (usage_start_time AT TIME ZONE 'UTC')::DATE >= DATE '2026-07-01' AND (usage_start_time AT TIME ZONE 'UTC')::DATE < DATE '2026-10-01'),
g AS (SELECT project_id, sum(cost) AS qtd_cost, coalesce(sum(cost) FILTER (WHERE d >= DATE '2026-09-01'), 0.0) AS mtd_cost,
        coalesce(sum(cost) FILTER (WHERE d = DATE '2026-09-30'), 0.0) AS yesterday_cost FROM b GROUP BY project_id),
r AS (SELECT *, rank() OVER (ORDER BY yesterday_cost DESC) AS rk FROM g)
SELECT project_id, qtd_cost, mtd_cost, yesterday_cost, CASE WHEN rk <= 5 AND yesterday_cost > 0 THEN rk::INT END AS yesterday_rank FROM r
