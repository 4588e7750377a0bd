-- Current orders per order year and status with customers and money totals.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderId ORDER BY RevisionNumber DESC) AS rn FROM order_headers) WHERE rn = 1)
SELECT CAST(year(OrderDate) AS INT) AS order_year, Status, count(*) AS orders, count(DISTINCT CustomerId) AS customers,
  sum(SubTotal) AS subtotal, sum(TaxAmt) AS tax, sum(Freight) AS freight
FROM cur GROUP BY ALL
