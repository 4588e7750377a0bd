-- The twenty current orders with the greatest SubTotal.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderId ORDER BY RevisionNumber DESC) AS rn FROM order_headers) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY SubTotal DESC, SalesOrderId) AS INT) AS rank,
  SalesOrderId, CustomerId, OrderDate, SubTotal
FROM cur ORDER BY SubTotal DESC, SalesOrderId LIMIT 20
