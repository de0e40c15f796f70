WITH ready AS (SELECT DISTINCT sub_code AS batch FROM member_activity WHERE ingest_ts < TIMESTAMPTZ '2026-10-01 00:00:00+00'),
c AS (SELECT sub_code AS batch, count(*) AS source_rows, count(*) FILTER (WHERE ingest_ts < TIMESTAMPTZ '2026-10-01 00:00:00+00') AS target_rows
      FROM member_activity WHERE event_date = DATE '2026-09-30' GROUP BY 1)
SELECT batch, DATE '2026-09-30' AS day, source_rows, target_rows FROM ready JOIN c USING (batch) WHERE source_rows > 0 AND target_rows = 0
