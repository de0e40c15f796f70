WITH t AS (SELECT * FROM member_activity WHERE ingest_ts < TIMESTAMPTZ '2026-09-28 00:00:00+00' AND event_date NOT BETWEEN DATE '2026-09-28' AND DATE '2026-09-30'
           UNION ALL SELECT * FROM member_activity WHERE event_date BETWEEN DATE '2026-09-28' AND DATE '2026-09-30')
SELECT event_date, count(*) AS rows, max(ingest_ts) AS max_ingest FROM t GROUP BY 1
