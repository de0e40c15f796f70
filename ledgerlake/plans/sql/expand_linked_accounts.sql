WITH seeds AS (SELECT DISTINCT nullif(upper(trim(member_token)), '') AS seed_token FROM member_activity
               WHERE lower(trim(event_type)) = 'purchase' AND event_date BETWEEN DATE '2026-09-24' AND DATE '2026-09-30'
                 AND nullif(upper(trim(member_token)), '') IS NOT NULL),
p AS (SELECT DISTINCT ON (member_token, snapshot_date) * FROM member_profile),
snap AS (SELECT member_token, customer_id FROM p WHERE snapshot_date = DATE '2026-10-01' AND customer_id IS NOT NULL AND customer_id <> -1),
seg AS (SELECT DISTINCT member_token FROM p WHERE snapshot_date BETWEEN DATE '2026-09-29' AND DATE '2026-10-01'
        AND segment_codes IS NOT NULL AND trim(segment_codes) <> '')
SELECT DISTINCT s.seed_token, sib.member_token, sib.customer_id
FROM seeds s JOIN snap sc ON sc.member_token = s.seed_token JOIN snap sib ON sib.customer_id = sc.customer_id
JOIN seg ON seg.member_token = sib.member_token
