WITH a AS (SELECT nullif(upper(trim(member_token)), '') AS t, lower(trim(event_type)) AS e, event_date FROM member_activity),
c AS (SELECT t, min(event_date) AS cohort_date FROM a
      WHERE t IS NOT NULL AND e = 'login' AND event_date BETWEEN DATE '2026-09-01' AND DATE '2026-09-30' GROUP BY t),
act AS (SELECT DISTINCT t, event_date FROM a WHERE t IS NOT NULL),
r AS (SELECT cohort_date, (event_date - cohort_date)::INT AS day_offset, count(*) AS retained FROM c JOIN act USING (t)
      WHERE event_date >= cohort_date AND event_date <= DATE '2026-09-30' GROUP BY 1, 2),
s AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT cohort_date, cohort_size, unnest(generate_series(0, least(29, (DATE '2026-09-30' - cohort_date)::INT))) AS day_offset FROM s)
SELECT cohort_date, day_offset::INT AS day_offset, cohort_size, coalesce(retained, 0)::BIGINT AS retained,
  coalesce(retained, 0) / cohort_size AS rate
FROM g LEFT JOIN r USING (cohort_date, day_offset)
