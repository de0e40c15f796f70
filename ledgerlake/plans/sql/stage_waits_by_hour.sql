WITH j AS (SELECT DISTINCT ON (job_id) * FROM job_runs WHERE total_slot_ms >= 1000000),
s AS (SELECT hour(creation_time AT TIME ZONE 'America/New_York')::INT AS hour_local, unnest(stages) AS st FROM j)
SELECT hour_local, count(*) AS stages, avg(st.wait_ms_avg) AS mean_wait_ms, max(st.wait_ms_max) AS max_wait_ms
FROM s WHERE st.slot_ms >= 10000 GROUP BY 1
