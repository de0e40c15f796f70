WITH a AS (SELECT trim(member_token) AS id, lower(trim(event_type)) AS e, event_date FROM member_activity),
email AS (SELECT id FROM a WHERE e IN ('open', 'click', 'login') AND event_date BETWEEN DATE '2026-09-24' AND DATE '2026-09-30'),
inst AS (SELECT DISTINCT trim(customer_user_id) AS cuid FROM app_installs
         WHERE (event_ts AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2026-09-24' AND DATE '2026-09-30'
           AND customer_user_id IS NOT NULL AND trim(customer_user_id) <> ''),
al AS (SELECT DISTINCT unnest(alias_ids) AS alias, member_token FROM member_profile),
toks AS (SELECT DISTINCT member_token FROM member_profile),
app AS (SELECT al.member_token AS id FROM inst JOIN al ON al.alias = inst.cuid
        UNION ALL
        SELECT inst.cuid FROM inst JOIN toks ON toks.member_token = inst.cuid WHERE inst.cuid NOT IN (SELECT alias FROM al)),
ids AS (SELECT DISTINCT lower(id) AS member_id FROM (SELECT id FROM email UNION ALL SELECT id FROM app) WHERE id IS NOT NULL AND lower(id) <> ''),
base AS (SELECT DISTINCT lower(trim(member_token)) AS member_id FROM member_activity WHERE event_date < DATE '2026-09-24' AND member_token IS NOT NULL)
SELECT member_id FROM ids WHERE member_id NOT IN (SELECT member_id FROM base)
