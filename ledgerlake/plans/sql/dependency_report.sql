WITH j AS (SELECT DISTINCT ON (job_id) * FROM job_runs
           WHERE statement_type IN ('CREATE_TABLE_AS_SELECT', 'INSERT', 'MERGE', 'DELETE') AND len(referenced_tables) > 0),
p AS (SELECT job_id, (creation_time AT TIME ZONE 'UTC')::DATE AS day, state = 'DONE' AND error_result IS NULL AS ok,
        list_transform(referenced_tables, lambda t: concat_ws('.', t.project_id, t.dataset_id,
          regexp_replace(regexp_replace(t.table_id, '\$.*$', ''), '@.*$', ''))) AS ps FROM j),
e AS (SELECT DISTINCT parent, child FROM (SELECT unnest(ps[1:len(ps) - 1]) AS parent, ps[len(ps)] AS child FROM p) WHERE parent <> child),
w AS (SELECT ps[len(ps)] AS tbl, day, ok FROM p),
st AS (SELECT tbl AS parent, bool_and(ok) AS succeeded FROM w WHERE day = DATE '2026-09-30' GROUP BY 1),
tasks AS (SELECT DISTINCT tbl AS task, split_part(tbl, '.', 2) AS group_id FROM w)
SELECT group_id, task, 'parent' AS relation, e.parent AS other_task, st.succeeded
FROM tasks JOIN e ON e.child = tasks.task LEFT JOIN st ON st.parent = e.parent
UNION ALL
SELECT group_id, task, 'outside_child', e.child, NULL::BOOLEAN
FROM tasks JOIN e ON e.parent = tasks.task WHERE split_part(e.child, '.', 2) <> group_id
