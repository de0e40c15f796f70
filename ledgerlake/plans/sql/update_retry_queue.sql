WITH ev AS (SELECT event_id, nullif(upper(trim(member_token)), '') AS member_token, event_ts, ingest_ts FROM member_activity
            WHERE lower(trim(event_type)) = 'sub' QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1),
b1 AS (SELECT DISTINCT ev.event_id FROM ev JOIN member_scores s ON s.member_token = ev.member_token AND s.effective_ts <= ev.event_ts
       AND s.effective_ts < TIMESTAMPTZ '2026-09-15 00:00:00+00' WHERE ev.ingest_ts < TIMESTAMPTZ '2026-09-15 00:00:00+00'),
q1 AS (SELECT event_id, member_token, event_ts, TIMESTAMPTZ '2026-09-15 00:00:00+00' AS queued_at FROM ev
       WHERE ingest_ts < TIMESTAMPTZ '2026-09-15 00:00:00+00' AND event_id NOT IN (SELECT event_id FROM b1)),
b2 AS (SELECT DISTINCT ev.event_id FROM ev JOIN member_scores s ON s.member_token = ev.member_token AND s.effective_ts <= ev.event_ts)
SELECT * FROM q1 WHERE event_id NOT IN (SELECT event_id FROM b2)
UNION ALL
SELECT event_id, member_token, event_ts, TIMESTAMPTZ '2026-10-01 00:00:00+00' FROM ev
WHERE event_id NOT IN (SELECT event_id FROM b2) AND event_id NOT IN (SELECT event_id FROM q1)
