WITH f AS (SELECT * FROM member_activity WHERE lower(trim(event_type)) IN ('login', 'logout')
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1),
e AS (SELECT nullif(upper(trim(member_token)), '') AS t, lower(trim(event_type)) AS e, event_ts, event_id FROM f),
p AS (SELECT t, e, event_ts, lead(e) OVER w AS ne, lead(event_ts) OVER w AS nts FROM e WHERE t IS NOT NULL
      WINDOW w AS (PARTITION BY t ORDER BY event_ts, event_id))
SELECT t AS member_token, count(*) AS sessions, sum((epoch_us(nts) - epoch_us(event_ts)) // 3600000000)::BIGINT AS total_hours
FROM p WHERE e = 'login' AND ne = 'logout' GROUP BY t
