WITH entries AS (
  SELECT member_token, score_type_id, score, effective_ts, effective_ts >= TIMESTAMPTZ '2026-09-15 00:00:00+00' AS new
  FROM member_scores WHERE effective_ts < TIMESTAMPTZ '2026-10-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY member_token, score_type_id, new ORDER BY effective_ts DESC, score_id DESC) = 1),
merged AS (
  SELECT member_token, score_type_id, count(*) = 2 AS replaced, bool_or(new) AS new,
    arg_max({'score_type_id': score_type_id, 'score': score, 'effective_ts': effective_ts}, new::INT) AS entry
  FROM entries GROUP BY member_token, score_type_id)
SELECT member_token, list(entry ORDER BY score_type_id) AS scores, (count(*) FILTER (replaced))::INT AS updated,
  (count(*) FILTER (new AND NOT replaced))::INT AS appended
FROM merged GROUP BY member_token
