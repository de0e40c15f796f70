WITH t AS (SELECT DISTINCT member_token FROM member_profile),
h AS (SELECT member_token, (('0x' || substr(md5(member_token), 1, 15))::BIGINT % 100)::INT AS bucket FROM t)
SELECT * FROM h WHERE bucket < 10
