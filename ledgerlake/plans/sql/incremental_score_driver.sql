WITH ev AS (SELECT event_id, nullif(upper(trim(member_token)), '') AS member_token, event_ts, ingest_ts FROM member_activity
            WHERE lower(trim(event_type)) = 'sub' QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1),
base AS (SELECT * FROM ev WHERE ingest_ts < TIMESTAMPTZ '2026-09-25 00:00:00+00'),
scored AS (SELECT DISTINCT base.event_id FROM base JOIN member_scores s ON s.member_token = base.member_token
           AND s.effective_ts <= base.event_ts AND s.effective_ts < TIMESTAMPTZ '2026-09-25 00:00:00+00')
SELECT event_id, member_token, event_ts, ingest_ts, 'change' AS source FROM ev
WHERE ingest_ts >= TIMESTAMPTZ '2026-09-25 00:00:00+00' AND event_id NOT IN (SELECT event_id FROM base)
UNION ALL
SELECT event_id, member_token, event_ts, ingest_ts, 'retry' FROM base WHERE event_id NOT IN (SELECT event_id FROM scored)
