WITH p AS (SELECT DISTINCT ON (member_token, snapshot_date) * FROM member_profile WHERE snapshot_date = DATE '2026-10-01'),
u AS (SELECT *, CASE WHEN customer_id IS NOT NULL AND customer_id <> -1 THEN 'C' || customer_id::VARCHAR ELSE 'M' || member_token END AS unit_id FROM p),
a AS (SELECT nullif(upper(trim(member_token)), '') AS t, lower(trim(event_type)) AS e, event_status, sub_code, event_date
      FROM member_activity WHERE event_date <= DATE '2026-10-01'),
subs AS (SELECT DISTINCT t AS member_token, lower(sub_code) AS interest FROM a
         WHERE t IS NOT NULL AND e = 'sub' AND event_status IN ('newopt', 'reopt', 'firstopt', 'reactopt')),
clicks AS (SELECT t AS member_token, max(event_date) AS last_click FROM a WHERE t IS NOT NULL AND e = 'click' GROUP BY 1),
segs AS (SELECT DISTINCT member_token, segment FROM (
           SELECT member_token, unnest(string_split_regex(lower(trim(segment_codes)), '\s+')) AS segment FROM p) WHERE segment <> ''),
base AS (SELECT unit_id, max(customer_id) FILTER (WHERE customer_id <> -1) AS customer_id,
           list_sort(list_distinct(list(member_token))) AS member_ids,
           list_sort(list_distinct(flatten(list(CASE WHEN is_email_purged = 0 THEN coalesce(alias_ids, []) ELSE [] END)))) AS alias_ids,
           max(state_code) AS state_code, min(created_ts) AS first_created, max(last_access_ts) AS last_access
         FROM u GROUP BY unit_id),
i AS (SELECT u.unit_id, list_sort(list_distinct(list(s.interest) FILTER (WHERE s.interest IS NOT NULL))) AS interests
      FROM u LEFT JOIN subs s USING (member_token) GROUP BY u.unit_id),
sg AS (SELECT u.unit_id, list_sort(list_distinct(list(s.segment) FILTER (WHERE s.segment IS NOT NULL))) AS segments
       FROM u LEFT JOIN segs s USING (member_token) GROUP BY u.unit_id),
c AS (SELECT u.unit_id, max(c.last_click) AS last_click FROM u LEFT JOIN clicks c USING (member_token) GROUP BY u.unit_id)
SELECT base.unit_id, customer_id, member_ids, alias_ids, state_code, first_created, last_access,
  coalesce(interests, []) AS interests,
  list_sort(list_distinct(list_concat(coalesce(interests, []), list_transform(coalesce(interests, []), lambda x: split_part(x, '_', 1))))) AS unified_interests,
  coalesce(segments, []) AS segments, (DATE '2026-10-01' - last_click)::INT AS days_since_click
FROM base JOIN i USING (unit_id) JOIN sg USING (unit_id) JOIN c USING (unit_id)
