WITH b AS (SELECT member_token, score_type_id, score, effective_ts, score_id FROM member_scores WHERE effective_ts < TIMESTAMPTZ '2026-09-15 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY member_token, score_type_id ORDER BY effective_ts DESC, score_id DESC) = 1),
c AS (SELECT member_token, score_type_id, score, effective_ts, score_id FROM member_scores WHERE effective_ts < TIMESTAMPTZ '2026-10-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY member_token, score_type_id ORDER BY effective_ts DESC, score_id DESC) = 1)
SELECT c.*, CASE WHEN b.member_token IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM c LEFT JOIN b USING (member_token, score_type_id) WHERE b.member_token IS NULL OR b.score IS DISTINCT FROM c.score
UNION ALL
SELECT b.*, 'unchanged' FROM b LEFT JOIN c USING (member_token, score_type_id) WHERE c.member_token IS NULL OR b.score IS NOT DISTINCT FROM c.score
