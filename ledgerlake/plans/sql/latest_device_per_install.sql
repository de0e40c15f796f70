WITH i AS (SELECT DISTINCT * FROM app_installs),
f AS (SELECT install_id, min(install_ts) AS first_seen FROM i GROUP BY 1),
l AS (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY install_id ORDER BY event_ts DESC, event_name, feed, app_id, app_name,
        platform, ios_ad_id NULLS FIRST, android_ad_id NULLS FIRST, customer_user_id NULLS FIRST, install_ts) = 1)
SELECT l.install_id, app_id, regexp_replace(regexp_replace(lower(trim(app_name)), ' \(ios\)$', ''), ' - android$', '') AS app_name_norm,
  lower(platform) AS platform, event_name, event_ts, first_seen, ios_ad_id, android_ad_id, customer_user_id
FROM l JOIN f USING (install_id)
