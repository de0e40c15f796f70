WITH p AS (SELECT DISTINCT ON (member_token, snapshot_date) * FROM member_profile
           WHERE snapshot_date = DATE '2026-10-01' AND customer_id IS NOT NULL AND customer_id <> -1),
cur AS (SELECT customer_id, arg_max(member_token, (created_ts, member_token)) AS current_token FROM p GROUP BY 1),
x AS (SELECT p.member_token AS retired_token, current_token FROM p JOIN cur USING (customer_id) WHERE p.member_token <> current_token),
fb AS (SELECT member_token, score_type_id, arg_max(score, (effective_ts, score_id)) AS fallback_score FROM member_scores
       WHERE score IS NOT NULL GROUP BY 1, 2),
f AS (SELECT s.score_id, coalesce(x.current_token, s.member_token) AS member_token, s.member_token AS original_token, s.score_type_id,
        coalesce(s.score, fb.fallback_score) AS score, s.score IS NULL AND fb.fallback_score IS NOT NULL AS score_filled, s.effective_ts
      FROM member_scores s LEFT JOIN x ON s.member_token = x.retired_token
      LEFT JOIN fb ON fb.member_token = s.member_token AND fb.score_type_id = s.score_type_id),
b AS (SELECT DISTINCT * FROM score_bands)
SELECT f.score_id, f.member_token, f.original_token, f.score_type_id, f.score, f.score_filled, f.effective_ts,
  coalesce(b.band_desc, 'unbanded') AS band_desc
FROM f LEFT JOIN b ON b.score_type_id = f.score_type_id AND b.valid_from <= f.effective_ts
  AND (b.valid_to IS NULL OR f.effective_ts < b.valid_to) AND f.score >= b.score_min AND f.score <= b.score_max
