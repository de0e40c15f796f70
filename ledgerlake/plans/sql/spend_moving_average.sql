WITH d AS (SELECT (usage_start_time AT TIME ZONE 'UTC')::DATE AS day, sum(cost) AS day_cost FROM billing_lines GROUP BY 1),
w AS (SELECT *, row_number() OVER (ORDER BY day) rn, sum(day_cost) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sum_7 FROM d)
SELECT day, day_cost, sum_7, sum_7 / 7 AS avg_7 FROM w WHERE rn >= 7
