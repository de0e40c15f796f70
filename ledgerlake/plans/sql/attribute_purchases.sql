WITH a AS (SELECT *, nullif(upper(trim(member_token)), '') AS t, lower(trim(event_type)) AS e, lower(trim(campaign_token)) AS k FROM member_activity),
p AS (SELECT * FROM a WHERE e = 'purchase' AND event_ts >= TIMESTAMPTZ '2026-09-24 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-10-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1),
c AS (SELECT t, k, event_ts FROM a WHERE e = 'click' AND t IS NOT NULL AND k IS NOT NULL)
SELECT p.event_id, p.t AS member_token, p.k AS campaign_key, p.amount, p.event_ts,
  EXISTS (SELECT 1 FROM c WHERE c.t = p.t AND c.k = p.k AND c.event_ts <= p.event_ts
          AND c.event_ts >= p.event_ts - INTERVAL 7 DAY) AS clicked
FROM p
