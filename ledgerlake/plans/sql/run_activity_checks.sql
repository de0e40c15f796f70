WITH a AS (SELECT *, count(*) OVER (PARTITION BY event_id) AS dups FROM member_activity),
c AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE member_token IS NULL) AS r1,
  count(*) FILTER (WHERE member_token IS NOT NULL AND member_token <> upper(trim(member_token))) AS r2,
  count(*) FILTER (WHERE event_type NOT IN ('send','open','click','sub','unsub','unsublock','purchase','login','logout')) AS r3,
  count(*) FILTER (WHERE ingest_ts < event_ts) AS r4,
  count(*) FILTER (WHERE event_date <> (event_ts AT TIME ZONE 'UTC')::DATE) AS r5,
  count(*) FILTER (WHERE props IS NOT NULL AND json_valid(props) IS NOT TRUE) AS r6,
  count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase' AND (amount IS NULL OR amount < 0)) AS r7,
  count(*) FILTER (WHERE dups > 1) AS r8 FROM a)
SELECT rule, failed_rows, total AS total_rows, failed_rows = 0 AS passed FROM (
  SELECT 'token_not_null' AS rule, r1 AS failed_rows, total FROM c UNION ALL SELECT 'token_clean', r2, total FROM c
  UNION ALL SELECT 'type_known', r3, total FROM c UNION ALL SELECT 'ingest_after_event', r4, total FROM c
  UNION ALL SELECT 'date_matches_ts', r5, total FROM c UNION ALL SELECT 'props_json', r6, total FROM c
  UNION ALL SELECT 'purchase_amount', r7, total FROM c UNION ALL SELECT 'event_id_unique', r8, total FROM c)
