WITH p AS (SELECT DISTINCT ON (member_token, snapshot_date) * FROM member_profile),
blk AS (SELECT DISTINCT nullif(upper(trim(member_token)), '') AS member_token, event_date FROM member_activity WHERE lower(trim(event_type)) = 'unsublock'),
base AS (SELECT member_token, last_access_ts, (created_ts AT TIME ZONE 'UTC')::DATE AS created_date, is_email_purged, is_do_not_sell
         FROM p WHERE snapshot_date = DATE '2026-09-30' AND is_test_account = 0 AND (
           coalesce(removal_reason_code IN ('00','05','10','24','25','30','35','40','47') AND last_access_ts >= TIMESTAMPTZ '2021-09-30 00:00:00+00', FALSE)
           OR member_token IN (SELECT member_token FROM blk WHERE event_date BETWEEN DATE '2021-09-30' AND DATE '2026-09-30' AND member_token IS NOT NULL))),
daily AS (SELECT member_token, last_access_ts, (created_ts AT TIME ZONE 'UTC')::DATE AS created_date, is_email_purged, is_do_not_sell
          FROM p WHERE snapshot_date = DATE '2026-10-01' AND is_test_account = 0 AND (
            coalesce(removal_reason_code IN ('00','05','10','24','25','30','35','40','47') AND last_access_ts >= TIMESTAMPTZ '2026-09-28 00:00:00+00', FALSE)
            OR member_token IN (SELECT member_token FROM blk WHERE event_date BETWEEN DATE '2026-09-28' AND DATE '2026-10-01' AND member_token IS NOT NULL)))
SELECT * FROM daily UNION ALL SELECT * FROM base WHERE member_token NOT IN (SELECT member_token FROM daily)
