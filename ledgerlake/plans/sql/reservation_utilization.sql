WITH j AS (SELECT DISTINCT ON (job_id) * FROM job_runs WHERE reservation_id IS NOT NULL AND reservation_id <> ''),
names AS (SELECT DISTINCT reservation_id FROM j),
ch AS (SELECT DISTINCT reservation_name, change_timestamp,
         CASE WHEN action = 'DELETE' OR slot_capacity IS NULL THEN 0 ELSE slot_capacity END AS cap FROM reservation_changes),
inspan AS (SELECT job_id, reservation_id, creation_time FROM j
           WHERE creation_time >= TIMESTAMPTZ '2026-09-01 00:00:00+00' AND creation_time < TIMESTAMPTZ '2026-10-01 00:00:00+00'),
pj AS (SELECT i.job_id, i.reservation_id, coalesce(arg_max(c.cap, (c.change_timestamp, c.cap)), 0) AS cap
       FROM inspan i LEFT JOIN ch c ON c.reservation_name = i.reservation_id AND c.change_timestamp <= i.creation_time
       GROUP BY i.job_id, i.reservation_id),
capj AS (SELECT reservation_id, count(*) AS jobs, avg(cap) AS mean_capacity FROM pj GROUP BY 1),
latest AS (SELECT n.reservation_id, coalesce(arg_max(c.cap, (c.change_timestamp, c.cap)), 0)::BIGINT AS latest_capacity
           FROM names n LEFT JOIN ch c ON c.reservation_name = n.reservation_id AND c.change_timestamp <= TIMESTAMPTZ '2026-10-01 00:00:00+00'
           GROUP BY n.reservation_id),
u AS (SELECT reservation_id, sum(period_slot_ms) AS slot_ms FROM job_periods
      WHERE period_start >= TIMESTAMPTZ '2026-09-01 00:00:00+00' AND period_start < TIMESTAMPTZ '2026-10-01 00:00:00+00' GROUP BY 1)
SELECT n.reservation_id, coalesce(capj.jobs, 0)::BIGINT AS jobs, coalesce(u.slot_ms, 0) / 2592000000.0 AS mean_usage,
  capj.mean_capacity::DOUBLE AS mean_capacity, latest.latest_capacity,
  CASE WHEN capj.mean_capacity <> 0 THEN coalesce(u.slot_ms, 0) / 2592000000.0 / capj.mean_capacity END AS utilization
FROM names n LEFT JOIN capj USING (reservation_id) LEFT JOIN latest USING (reservation_id) LEFT JOIN u USING (reservation_id)
