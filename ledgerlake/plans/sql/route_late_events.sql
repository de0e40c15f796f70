SELECT (ingest_ts AT TIME ZONE 'UTC')::DATE AS arrival_date, count(*) AS rows,
  count(*) FILTER (WHERE event_date < (ingest_ts AT TIME ZONE 'UTC')::DATE) AS late_rows,
  count(*) FILTER (WHERE event_date < (ingest_ts AT TIME ZONE 'UTC')::DATE) / count(*) AS late_share,
  min(event_date) AS oldest_event_date
FROM member_activity GROUP BY 1
