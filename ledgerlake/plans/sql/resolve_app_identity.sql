WITH i AS (SELECT DISTINCT install_id, app_id, trim(customer_user_id) AS cuid FROM app_installs
           WHERE customer_user_id IS NOT NULL AND trim(customer_user_id) <> ''),
al AS (SELECT DISTINCT unnest(alias_ids) AS alias, member_token FROM member_profile),
toks AS (SELECT DISTINCT member_token FROM member_profile)
SELECT DISTINCT install_id, app_id, member_token FROM (
  SELECT i.install_id, i.app_id, al.member_token FROM i JOIN al ON al.alias = i.cuid
  UNION ALL
  SELECT i.install_id, i.app_id, toks.member_token FROM i JOIN toks ON toks.member_token = i.cuid)
