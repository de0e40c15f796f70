WITH o AS (SELECT * FROM member_scores WHERE effective_ts < TIMESTAMPTZ '2026-09-15 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY member_token, score_type_id ORDER BY effective_ts DESC, score_id DESC) = 1),
n AS (SELECT * FROM member_scores WHERE effective_ts < TIMESTAMPTZ '2026-10-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY member_token, score_type_id ORDER BY effective_ts DESC, score_id DESC) = 1),
oa AS (SELECT member_token, list({'score_type_id': score_type_id, 'score': score} ORDER BY score_type_id) AS old_scores FROM o GROUP BY 1),
na AS (SELECT member_token, list({'score_type_id': score_type_id, 'score': score} ORDER BY score_type_id) AS new_scores FROM n GROUP BY 1)
SELECT na.member_token, oa.old_scores, na.new_scores FROM na LEFT JOIN oa USING (member_token)
WHERE oa.old_scores IS NULL OR oa.old_scores IS DISTINCT FROM na.new_scores
