-- Exact distinct, null and row counts per order header column.
SELECT 'SalesOrderId' AS "column", count(DISTINCT SalesOrderId) AS distinct_values, count(*) FILTER (WHERE SalesOrderId IS NULL) AS nulls, count(*) AS rows FROM order_headers
UNION ALL SELECT 'RevisionNumber' AS "column", count(DISTINCT RevisionNumber) AS distinct_values, count(*) FILTER (WHERE RevisionNumber IS NULL) AS nulls, count(*) AS rows FROM order_headers
UNION ALL SELECT 'OrderDate' AS "column", count(DISTINCT OrderDate) AS distinct_values, count(*) FILTER (WHERE OrderDate IS NULL) AS nulls, count(*) AS rows FROM order_headers
UNION ALL SELECT 'DueDate' AS "column", count(DISTINCT DueDate) AS distinct_values, count(*) FILTER (WHERE DueDate IS NULL) AS nulls, count(*) AS rows FROM order_headers
UNION ALL SELECT 'ShipDate' AS "column", count(DISTINCT ShipDate) AS distinct_values, count(*) FILTER (WHERE ShipDate IS NULL) AS nulls, count(*) AS rows FROM order_headers
UNION ALL SELECT 'Status' AS "column", count(DISTINCT Status) AS distinct_values, count(*) FILTER (WHERE Status IS NULL) AS nulls, count(*) AS rows FROM order_headers
UNION ALL SELECT 'OnlineOrderFlag' AS "column", count(DISTINCT OnlineOrderFlag) AS distinct_values, count(*) FILTER (WHERE OnlineOrderFlag IS NULL) AS nulls, count(*) AS rows FROM order_headers
UNION ALL SELECT 'PurchaseOrderNumber' AS "column", count(DISTINCT PurchaseOrderNumber) AS distinct_values, count(*) FILTER (WHERE PurchaseOrderNumber IS NULL) AS nulls, count(*) AS rows FROM order_headers
UNION ALL SELECT 'AccountNumber' AS "column", count(DISTINCT AccountNumber) AS distinct_values, count(*) FILTER (WHERE AccountNumber IS NULL) AS nulls, count(*) AS rows FROM order_headers
UNION ALL SELECT 'CustomerId' AS "column", count(DISTINCT CustomerId) AS distinct_values, count(*) FILTER (WHERE CustomerId IS NULL) AS nulls, count(*) AS rows FROM order_headers
UNION ALL SELECT 'ShipToAddressId' AS "column", count(DISTINCT ShipToAddressId) AS distinct_values, count(*) FILTER (WHERE ShipToAddressId IS NULL) AS nulls, count(*) AS rows FROM order_headers
UNION ALL SELECT 'ShipMethod' AS "column", count(DISTINCT ShipMethod) AS distinct_values, count(*) FILTER (WHERE ShipMethod IS NULL) AS nulls, count(*) AS rows FROM order_headers
UNION ALL SELECT 'SubTotal' AS "column", count(DISTINCT SubTotal) AS distinct_values, count(*) FILTER (WHERE SubTotal IS NULL) AS nulls, count(*) AS rows FROM order_headers
UNION ALL SELECT 'TaxAmt' AS "column", count(DISTINCT TaxAmt) AS distinct_values, count(*) FILTER (WHERE TaxAmt IS NULL) AS nulls, count(*) AS rows FROM order_headers
UNION ALL SELECT 'Freight' AS "column", count(DISTINCT Freight) AS distinct_values, count(*) FILTER (WHERE Freight IS NULL) AS nulls, count(*) AS rows FROM order_headers
UNION ALL SELECT 'Comment' AS "column", count(DISTINCT Comment) AS distinct_values, count(*) FILTER (WHERE Comment IS NULL) AS nulls, count(*) AS rows FROM order_headers
UNION ALL SELECT 'ModifiedDate' AS "column", count(DISTINCT ModifiedDate) AS distinct_values, count(*) FILTER (WHERE ModifiedDate IS NULL) AS nulls, count(*) AS rows FROM order_headers
