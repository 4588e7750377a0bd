-- Orders, first and last order date and net line revenue per customer.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderId ORDER BY RevisionNumber DESC) AS rn FROM order_headers) WHERE rn = 1),
kept AS (SELECT SalesOrderId, CustomerId, OrderDate FROM cur WHERE Status NOT IN (4, 6) AND CustomerId IS NOT NULL),
l AS (SELECT DISTINCT * FROM order_lines),
t AS (SELECT SalesOrderId, sum(round(CAST(CAST(CAST(OrderQty AS DECIMAL(10,0)) * UnitPrice AS DECIMAL(27,4)) * CAST(1 - UnitPriceDiscount AS DECIMAL(10,4)) AS DECIMAL(38,8)), 4)) AS amount FROM l GROUP BY SalesOrderId)
SELECT k.CustomerId, count(*) AS orders, min(k.OrderDate) AS first_order, max(k.OrderDate) AS last_order,
  coalesce(sum(t.amount), 0) AS revenue
FROM kept k LEFT JOIN t ON t.SalesOrderId = k.SalesOrderId GROUP BY k.CustomerId
