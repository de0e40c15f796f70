SELECT event_date, count(*) AS rows, min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM member_activity WHERE event_date < DATE '2026-09-10' GROUP BY event_date
