WITH a AS (SELECT *, upper(trim(member_token)) AS tok, lower(trim(event_type)) AS kind FROM member_activity),
firsts AS (
  SELECT r.* FROM (SELECT event_id, min({'ingest_ts': ingest_ts, 'member_token': member_token, 'tok': tok, 'kind': kind, 'event_date': event_date, 'amount': amount}) AS r
                   FROM a WHERE kind IN ('open', 'click', 'purchase') GROUP BY event_id)),
days AS (
  SELECT tok AS member_token, event_date, count(*) FILTER (kind = 'open') AS opens, count(*) FILTER (kind = 'click') AS clicks,
    count(*) FILTER (kind = 'purchase') AS purchases, coalesce(sum(amount) FILTER (kind = 'purchase'), 0) AS amount
  FROM firsts WHERE tok <> '' GROUP BY 1, 2)
SELECT d.member_token, d.event_date, d.opens AS opens_1d, d.clicks AS clicks_1d, d.purchases AS purchases_1d, d.amount AS amount_1d,
  sum(w.opens)::BIGINT AS opens_7d, sum(w.clicks)::BIGINT AS clicks_7d, sum(w.purchases)::BIGINT AS purchases_7d, sum(w.amount) AS amount_7d,
  (SELECT d.event_date - max(p.event_date) FROM days p WHERE p.member_token = d.member_token AND p.event_date < d.event_date)::INT AS days_since_previous
FROM days d JOIN days w ON w.member_token = d.member_token AND w.event_date BETWEEN d.event_date - 6 AND d.event_date
GROUP BY ALL
