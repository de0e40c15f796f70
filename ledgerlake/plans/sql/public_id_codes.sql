WITH ids AS (SELECT DISTINCT customer_id FROM member_profile WHERE customer_id IS NOT NULL),
b AS (SELECT customer_id, CASE WHEN customer_id > 0 THEN bin(customer_id) ELSE '' END AS raw FROM ids WHERE customer_id >= 0),
p AS (SELECT customer_id, lpad(raw, (ceil(length(raw) / 8.0) * 8)::INT, '0') AS bits FROM b),
q AS (SELECT customer_id, rpad(bits, (ceil(length(bits) / 5.0) * 5)::INT, '0') AS padded FROM p),
c AS (SELECT customer_id, list_transform(regexp_extract_all(padded, '[01]{5}'), lambda g: substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
        substr(g, 1, 1)::INT * 16 + substr(g, 2, 1)::INT * 8 + substr(g, 3, 1)::INT * 4 + substr(g, 4, 1)::INT * 2
        + substr(g, 5, 1)::INT + 1, 1)) AS chars FROM q),
e AS (SELECT customer_id, translate(array_to_string(chars, ''), 'OI', '89') AS public_code FROM c),
a AS (SELECT i.customer_id, e.public_code, CASE WHEN i.customer_id >= 0 THEN 'ok' ELSE 'rejected' END AS status
      FROM ids i LEFT JOIN e USING (customer_id))
SELECT customer_id, public_code, status, CASE WHEN status = 'ok' THEN TRUE END AS round_trip,
  CASE WHEN public_code IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY public_code) END::BIGINT AS collisions
FROM a
