WITH a AS (SELECT event_id, props, CASE WHEN json_valid(props) THEN json_type(CASE WHEN json_valid(props) THEN props END) = 'OBJECT' ELSE FALSE END AS obj
           FROM member_activity),
b AS (SELECT event_id, props, obj, CASE WHEN obj THEN props END AS good FROM a)
SELECT event_id, json_extract_string(good, '$.ua') AS ua, TRY_CAST(json_extract(good, '$.v') AS INTEGER) AS v,
  CASE WHEN props IS NULL THEN NULL ELSE coalesce(obj, FALSE) END AS props_valid
FROM b
