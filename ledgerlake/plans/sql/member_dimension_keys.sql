WITH p AS (SELECT DISTINCT ON (member_token, snapshot_date) * FROM member_profile WHERE snapshot_date = DATE '2026-10-01'),
r AS (SELECT member_token, customer_id, unnest(CASE WHEN alias_ids IS NULL OR len(alias_ids) = 0 THEN [NULL] ELSE alias_ids END) AS alias_id FROM p),
md AS (SELECT member_token, row_number() OVER (ORDER BY sha256(member_token), member_token) AS member_key, sha256(member_token) AS member_token_hash
       FROM (SELECT DISTINCT member_token FROM r)),
ad AS (SELECT alias_id, row_number() OVER (ORDER BY sha256(alias_id), alias_id) AS alias_key, sha256(alias_id) AS alias_id_hash
       FROM (SELECT DISTINCT alias_id FROM r WHERE alias_id IS NOT NULL))
SELECT r.member_token, md.member_key, md.member_token_hash, r.customer_id, r.alias_id, ad.alias_key, ad.alias_id_hash
FROM r LEFT JOIN md USING (member_token) LEFT JOIN ad USING (alias_id)
