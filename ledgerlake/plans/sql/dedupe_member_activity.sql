SELECT * FROM (SELECT DISTINCT * FROM member_activity) a
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, member_token, event_type, event_status, sub_code,
  campaign_token, event_ts, event_date, amount, props) = 1
