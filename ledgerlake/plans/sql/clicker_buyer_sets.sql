WITH a AS (SELECT nullif(upper(trim(member_token)), '') AS t, lower(trim(event_type)) AS e FROM member_activity),
c AS (SELECT DISTINCT t FROM a WHERE e = 'click' AND t IS NOT NULL),
p AS (SELECT DISTINCT t FROM a WHERE e = 'purchase' AND t IS NOT NULL)
SELECT c.t AS member_token, CASE WHEN p.t IS NOT NULL THEN 'both' ELSE 'click_only' END AS segment FROM c LEFT JOIN p USING (t)
