WITH o AS (SELECT o_custkey, date_trunc('month', o_orderdate)::DATE AS m FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
f AS (SELECT o_custkey, min(m) AS cohort_month FROM o GROUP BY 1),
a AS (SELECT DISTINCT o.o_custkey, f.cohort_month,
        (year(m) - year(cohort_month)) * 12 + month(m) - month(cohort_month) AS k FROM o JOIN f USING (o_custkey))
SELECT f.cohort_month, count(DISTINCT f.o_custkey) AS cohort_size,
  (SELECT count(*) FROM a WHERE a.cohort_month = f.cohort_month AND k = 1) AS m1,
  (SELECT count(*) FROM a WHERE a.cohort_month = f.cohort_month AND k = 2) AS m2,
  (SELECT count(*) FROM a WHERE a.cohort_month = f.cohort_month AND k = 3) AS m3,
  (SELECT count(*) FROM a WHERE a.cohort_month = f.cohort_month AND k = 4) AS m4,
  (SELECT count(*) FROM a WHERE a.cohort_month = f.cohort_month AND k = 5) AS m5,
  (SELECT count(*) FROM a WHERE a.cohort_month = f.cohort_month AND k = 6) AS m6
FROM f GROUP BY f.cohort_month
