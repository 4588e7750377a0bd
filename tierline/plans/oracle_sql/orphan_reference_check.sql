-- References to parent ids missing from their parent tables, with child row counts.
SELECT 'order_headers' AS child_table, 'CustomerId' AS child_column, CustomerId AS missing_id, count(*) AS "references"
FROM order_headers WHERE CustomerId IS NOT NULL AND CustomerId NOT IN (SELECT CustomerId FROM crm_customers WHERE CustomerId IS NOT NULL) GROUP BY CustomerId
UNION ALL SELECT 'order_headers', 'ShipToAddressId', ShipToAddressId, count(*)
FROM order_headers WHERE ShipToAddressId IS NOT NULL AND ShipToAddressId NOT IN (SELECT AddressId FROM crm_addresses) GROUP BY ShipToAddressId
UNION ALL SELECT 'order_lines', 'SalesOrderId', SalesOrderId, count(*)
FROM order_lines WHERE SalesOrderId NOT IN (SELECT SalesOrderId FROM order_headers) GROUP BY SalesOrderId
UNION ALL SELECT 'order_lines', 'ProductId', ProductId, count(*)
FROM order_lines WHERE ProductId IS NOT NULL AND ProductId NOT IN (SELECT ProductId FROM catalog_products) GROUP BY ProductId
UNION ALL SELECT 'payments', 'SalesOrderId', SalesOrderId, count(*)
FROM payments WHERE SalesOrderId NOT IN (SELECT SalesOrderId FROM order_headers) GROUP BY SalesOrderId
UNION ALL SELECT 'payments', 'CustomerId', CustomerId, count(*)
FROM payments WHERE CustomerId IS NOT NULL AND CustomerId NOT IN (SELECT CustomerId FROM crm_customers WHERE CustomerId IS NOT NULL) GROUP BY CustomerId
UNION ALL SELECT 'crm_addresses', 'CustomerId', CustomerId, count(*)
FROM crm_addresses WHERE CustomerId IS NOT NULL AND CustomerId NOT IN (SELECT CustomerId FROM crm_customers WHERE CustomerId IS NOT NULL) GROUP BY CustomerId
