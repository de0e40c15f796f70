WITH p AS (SELECT DISTINCT install_id, customer_user_id FROM app_installs WHERE customer_user_id IS NOT NULL AND customer_user_id <> '')
SELECT 'install_user_one_to_one' AS "check", count(DISTINCT install_id) AS distinct_installs, count(DISTINCT customer_user_id) AS distinct_users,
  count(*) AS distinct_pairs,
  NOT (count(DISTINCT install_id) = count(DISTINCT customer_user_id) AND count(DISTINCT customer_user_id) = count(*)) AS failed
FROM p
