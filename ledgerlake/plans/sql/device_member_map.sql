WITH i AS (SELECT DISTINCT * FROM app_installs),
l AS (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY install_id ORDER BY event_ts DESC, event_name, feed, app_id, app_name,
        platform, ios_ad_id NULLS FIRST, android_ad_id NULLS FIRST, customer_user_id NULLS FIRST, install_ts) = 1),
d AS (SELECT install_id, lower(platform) AS platform,
        nullif(CASE WHEN lower(platform) = 'ios' THEN ios_ad_id WHEN lower(platform) = 'android' THEN android_ad_id END, '') AS ad_id,
        trim(customer_user_id) AS cuid FROM l),
al AS (SELECT DISTINCT unnest(alias_ids) AS alias, member_token FROM member_profile),
toks AS (SELECT DISTINCT member_token FROM member_profile),
r AS (SELECT install_id, min(member_token) AS member_token FROM (
        SELECT d.install_id, al.member_token FROM d JOIN al ON al.alias = d.cuid
        UNION ALL SELECT d.install_id, toks.member_token FROM d JOIN toks ON toks.member_token = d.cuid) GROUP BY 1)
SELECT d.install_id, platform, ad_id, r.member_token FROM d LEFT JOIN r USING (install_id)
WHERE r.member_token IS NOT NULL OR coalesce(length(ad_id), 0) >= 20
