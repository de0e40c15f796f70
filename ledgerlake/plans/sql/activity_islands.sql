WITH d AS (SELECT DISTINCT nullif(upper(trim(member_token)), '') AS member_token, event_date FROM member_activity
           WHERE nullif(upper(trim(member_token)), '') IS NOT NULL),
g AS (SELECT *, event_date - (row_number() OVER (PARTITION BY member_token ORDER BY event_date))::INT AS grp FROM d)
SELECT member_token, min(event_date) AS span_start, max(event_date) AS span_end, count(*)::INT AS days FROM g GROUP BY member_token, grp
