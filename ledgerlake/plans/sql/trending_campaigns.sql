WITH c AS (SELECT * FROM member_activity WHERE lower(trim(event_type)) = 'click'
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1),
k AS (SELECT lower(trim(campaign_token)) AS campaign_key, event_date FROM c WHERE campaign_token IS NOT NULL),
w AS (SELECT campaign_key, event_date - ((dayofweek(event_date) + 6) % 7)::INT AS week_start, count(*) AS clicks FROM k GROUP BY 1, 2)
SELECT a.campaign_key, a.week_start, a.clicks, b.clicks AS prev_clicks, (a.clicks - b.clicks) / b.clicks AS growth
FROM w a JOIN w b ON a.campaign_key = b.campaign_key AND b.week_start = a.week_start - 7
WHERE (a.clicks - b.clicks) / b.clicks >= 3
