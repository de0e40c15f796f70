WITH j AS (SELECT DISTINCT ON (job_id) * FROM job_runs),
t AS (SELECT *, coalesce(
        CASE WHEN regexp_matches(query, '^\s*-- tag:[ \t]*(\w+)') THEN regexp_extract(query, '^\s*-- tag:[ \t]*(\w+)', 1) END,
        list_filter(labels, lambda l: lower(l.key) = 'team')[1].value, 'untagged') AS tag FROM j)
SELECT tag, count(*) AS jobs, count(*) FILTER (WHERE state = 'DONE') AS done_jobs,
  coalesce(sum(date_diff('millisecond', start_time, end_time)) FILTER (WHERE start_time IS NOT NULL AND end_time IS NOT NULL), 0)::BIGINT AS total_elapsed_ms
FROM t GROUP BY tag
