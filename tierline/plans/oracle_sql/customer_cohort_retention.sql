-- Customers of each first-order month that order again, by calendar months after it.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderId ORDER BY RevisionNumber DESC) AS rn
                                         FROM order_headers) WHERE rn = 1),
k AS (SELECT CustomerId, date_trunc('month', OrderDate) AS m FROM cur WHERE Status NOT IN (4, 6) AND CustomerId IS NOT NULL),
f AS (SELECT CustomerId, min(m) AS c FROM k GROUP BY CustomerId),
s AS (SELECT c, count(*) AS cohort_customers FROM f GROUP BY c)
SELECT strftime(f.c, '%Y-%m') AS cohort, CAST(datediff('month', f.c, k.m) AS INT) AS months_after, any_value(s.cohort_customers) AS cohort_customers,
  count(DISTINCT k.CustomerId) AS customers, count(*) AS orders, count(DISTINCT k.CustomerId) / any_value(s.cohort_customers) AS retention
FROM k JOIN f ON f.CustomerId = k.CustomerId JOIN s ON s.c = f.c GROUP BY f.c, datediff('month', f.c, k.m)
