WITH c AS (SELECT service, cost, lower(sku) AS k FROM billing_lines)
SELECT service,
  CASE WHEN k LIKE '%egress%' THEN 'Network' WHEN k LIKE '%storage%' THEN 'Storage' WHEN k LIKE '%analysis%' THEN 'Compute'
       WHEN k LIKE '%slot%' THEN 'Compute' WHEN k LIKE '%vcpu%' OR k LIKE '%core%' OR k LIKE '%ram%' THEN 'Compute'
       WHEN k LIKE '%operations%' THEN 'Storage' ELSE service END AS category,
  CASE WHEN k LIKE '%egress%' THEN 'Egress' WHEN k LIKE '%storage%' THEN 'Capacity' WHEN k LIKE '%analysis%' THEN 'Query'
       WHEN k LIKE '%slot%' THEN 'Capacity' WHEN k LIKE '%vcpu%' OR k LIKE '%core%' OR k LIKE '%ram%' THEN 'Instance'
       WHEN k LIKE '%operations%' THEN 'Operations' ELSE 'Other' END AS usage_type,
  count(*) AS lines, sum(cost) AS cost
FROM c GROUP BY ALL
