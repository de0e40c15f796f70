WITH b AS (SELECT member_token, score_type_id, score, effective_ts, score_id FROM member_scores WHERE effective_ts < TIMESTAMPTZ '2026-09-15 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY member_token, score_type_id ORDER BY effective_ts DESC, score_id DESC) = 1),
c AS (SELECT member_token, score_type_id, score, effective_ts, score_id FROM member_scores WHERE effective_ts < TIMESTAMPTZ '2026-10-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY member_token, score_type_id ORDER BY effective_ts DESC, score_id DESC) = 1)
SELECT b.*, DATE '2026-09-15' AS recorded_on FROM b
UNION ALL
SELECT c.*, DATE '2026-10-01' FROM c LEFT JOIN b USING (member_token, score_type_id) WHERE b.member_token IS NULL OR b.score IS DISTINCT FROM c.score
