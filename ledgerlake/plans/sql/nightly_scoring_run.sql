WITH deliveries AS (
  SELECT event_id, upper(trim(member_token)) AS member_token, event_ts, ingest_ts FROM member_activity WHERE lower(trim(event_type)) = 'sub'),
events AS (
  SELECT event_id, r.ingest_ts, r.member_token, r.event_ts
  FROM (SELECT event_id, min({'ingest_ts': ingest_ts, 'member_token': member_token, 'event_ts': event_ts}) AS r FROM deliveries GROUP BY event_id)
  WHERE r.ingest_ts < TIMESTAMPTZ '2026-10-01 00:00:00+00'),
candidates AS (
  SELECT e.event_id, s.score_id, s.score_type_id, s.score, s.priority, s.effective_ts,
    greatest(TIMESTAMPTZ '2026-09-02 00:00:00+00', date_trunc('day', greatest(e.ingest_ts, d.delivered_ts)) + INTERVAL 1 DAY) AS run
  FROM events e JOIN member_scores s ON s.member_token = e.member_token AND s.effective_ts <= e.event_ts
  JOIN (SELECT score_id, min(delivered_ts) AS delivered_ts FROM score_deliveries GROUP BY score_id) d ON d.score_id = s.score_id),
firsts AS (SELECT event_id, min(run) AS run FROM candidates GROUP BY event_id HAVING min(run) <= TIMESTAMPTZ '2026-10-01 00:00:00+00'),
best AS (
  SELECT c.* FROM candidates c JOIN firsts f ON f.event_id = c.event_id AND c.run <= f.run
  QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY c.priority DESC, c.effective_ts DESC, c.score_id DESC) = 1)
SELECT e.event_id, e.member_token, e.event_ts, b.score_id, b.score,
  (SELECT min(g.band_code) FROM score_bands g WHERE g.score_type_id = b.score_type_id AND g.valid_from <= e.event_ts
     AND (g.valid_to IS NULL OR e.event_ts < g.valid_to) AND b.score BETWEEN g.score_min AND g.score_max) AS band_code,
  f.run::DATE AS scored_run
FROM events e LEFT JOIN best b ON b.event_id = e.event_id LEFT JOIN firsts f ON f.event_id = e.event_id
