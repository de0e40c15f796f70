WITH ev AS (
  SELECT event_id, nullif(upper(trim(member_token)), '') AS member_token, event_ts
  FROM member_activity WHERE lower(trim(event_type)) = 'sub'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1),
best AS (
  SELECT ev.event_id, arg_max({'id': s.score_id, 't': s.score_type_id, 'sc': s.score}, (s.priority, s.effective_ts, s.score_id)) AS b
  FROM ev JOIN member_scores s ON s.member_token = ev.member_token AND s.effective_ts <= ev.event_ts GROUP BY ev.event_id),
bands AS (SELECT DISTINCT * FROM score_bands)
SELECT ev.event_id, ev.member_token, ev.event_ts, b.id AS score_id, b.t AS score_type_id, b.sc AS score, bands.band_code,
  CASE WHEN b.id IS NOT NULL THEN 1 ELSE 0 END AS score_status
FROM ev LEFT JOIN best USING (event_id)
LEFT JOIN bands ON bands.score_type_id = b.t AND bands.valid_from <= ev.event_ts
  AND (bands.valid_to IS NULL OR ev.event_ts < bands.valid_to) AND b.sc >= bands.score_min AND b.sc <= bands.score_max
