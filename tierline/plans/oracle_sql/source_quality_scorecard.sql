-- Quality checks of every order database table, keyed by its first column.
SELECT 'crm_customers' AS table_name, 'rows' AS "check", NULL AS "column", count(*) AS value FROM crm_customers
UNION ALL SELECT 'crm_customers', 'nulls', 'CustomerId', count(*) FILTER (WHERE CustomerId IS NULL) FROM crm_customers
UNION ALL SELECT 'crm_customers', 'nulls', 'NameStyle', count(*) FILTER (WHERE NameStyle IS NULL) FROM crm_customers
UNION ALL SELECT 'crm_customers', 'nulls', 'Title', count(*) FILTER (WHERE Title IS NULL) FROM crm_customers
UNION ALL SELECT 'crm_customers', 'nulls', 'FirstName', count(*) FILTER (WHERE FirstName IS NULL) FROM crm_customers
UNION ALL SELECT 'crm_customers', 'nulls', 'MiddleName', count(*) FILTER (WHERE MiddleName IS NULL) FROM crm_customers
UNION ALL SELECT 'crm_customers', 'nulls', 'LastName', count(*) FILTER (WHERE LastName IS NULL) FROM crm_customers
UNION ALL SELECT 'crm_customers', 'nulls', 'Suffix', count(*) FILTER (WHERE Suffix IS NULL) FROM crm_customers
UNION ALL SELECT 'crm_customers', 'nulls', 'CompanyName', count(*) FILTER (WHERE CompanyName IS NULL) FROM crm_customers
UNION ALL SELECT 'crm_customers', 'nulls', 'SalesPerson', count(*) FILTER (WHERE SalesPerson IS NULL) FROM crm_customers
UNION ALL SELECT 'crm_customers', 'nulls', 'EmailAddress', count(*) FILTER (WHERE EmailAddress IS NULL) FROM crm_customers
UNION ALL SELECT 'crm_customers', 'nulls', 'Phone', count(*) FILTER (WHERE Phone IS NULL) FROM crm_customers
UNION ALL SELECT 'crm_customers', 'nulls', 'PasswordHash', count(*) FILTER (WHERE PasswordHash IS NULL) FROM crm_customers
UNION ALL SELECT 'crm_customers', 'nulls', 'ModifiedDate', count(*) FILTER (WHERE ModifiedDate IS NULL) FROM crm_customers
UNION ALL SELECT 'crm_customers', 'duplicate_keys', 'CustomerId', count(*) FILTER (WHERE n > 1) FROM (SELECT CustomerId, count(*) AS n FROM crm_customers GROUP BY CustomerId)
UNION ALL SELECT 'crm_customers', 'duplicate_rows', NULL, count(*) FILTER (WHERE n > 1) FROM (SELECT *, count(*) AS n FROM crm_customers GROUP BY ALL)
UNION ALL SELECT 'crm_customers', 'distinct_rows', NULL, count(*) FROM (SELECT DISTINCT * FROM crm_customers)
UNION ALL SELECT 'crm_addresses' AS table_name, 'rows' AS "check", NULL AS "column", count(*) AS value FROM crm_addresses
UNION ALL SELECT 'crm_addresses', 'nulls', 'AddressId', count(*) FILTER (WHERE AddressId IS NULL) FROM crm_addresses
UNION ALL SELECT 'crm_addresses', 'nulls', 'CustomerId', count(*) FILTER (WHERE CustomerId IS NULL) FROM crm_addresses
UNION ALL SELECT 'crm_addresses', 'nulls', 'AddressType', count(*) FILTER (WHERE AddressType IS NULL) FROM crm_addresses
UNION ALL SELECT 'crm_addresses', 'nulls', 'AddressLine1', count(*) FILTER (WHERE AddressLine1 IS NULL) FROM crm_addresses
UNION ALL SELECT 'crm_addresses', 'nulls', 'AddressLine2', count(*) FILTER (WHERE AddressLine2 IS NULL) FROM crm_addresses
UNION ALL SELECT 'crm_addresses', 'nulls', 'City', count(*) FILTER (WHERE City IS NULL) FROM crm_addresses
UNION ALL SELECT 'crm_addresses', 'nulls', 'StateProvince', count(*) FILTER (WHERE StateProvince IS NULL) FROM crm_addresses
UNION ALL SELECT 'crm_addresses', 'nulls', 'CountryRegion', count(*) FILTER (WHERE CountryRegion IS NULL) FROM crm_addresses
UNION ALL SELECT 'crm_addresses', 'nulls', 'PostalCode', count(*) FILTER (WHERE PostalCode IS NULL) FROM crm_addresses
UNION ALL SELECT 'crm_addresses', 'nulls', 'ModifiedDate', count(*) FILTER (WHERE ModifiedDate IS NULL) FROM crm_addresses
UNION ALL SELECT 'crm_addresses', 'duplicate_keys', 'AddressId', count(*) FILTER (WHERE n > 1) FROM (SELECT AddressId, count(*) AS n FROM crm_addresses GROUP BY AddressId)
UNION ALL SELECT 'crm_addresses', 'duplicate_rows', NULL, count(*) FILTER (WHERE n > 1) FROM (SELECT *, count(*) AS n FROM crm_addresses GROUP BY ALL)
UNION ALL SELECT 'crm_addresses', 'distinct_rows', NULL, count(*) FROM (SELECT DISTINCT * FROM crm_addresses)
UNION ALL SELECT 'catalog_products' AS table_name, 'rows' AS "check", NULL AS "column", count(*) AS value FROM catalog_products
UNION ALL SELECT 'catalog_products', 'nulls', 'ProductId', count(*) FILTER (WHERE ProductId IS NULL) FROM catalog_products
UNION ALL SELECT 'catalog_products', 'nulls', 'ProductNumber', count(*) FILTER (WHERE ProductNumber IS NULL) FROM catalog_products
UNION ALL SELECT 'catalog_products', 'nulls', 'Name', count(*) FILTER (WHERE Name IS NULL) FROM catalog_products
UNION ALL SELECT 'catalog_products', 'nulls', 'Color', count(*) FILTER (WHERE Color IS NULL) FROM catalog_products
UNION ALL SELECT 'catalog_products', 'nulls', 'StandardCost', count(*) FILTER (WHERE StandardCost IS NULL) FROM catalog_products
UNION ALL SELECT 'catalog_products', 'nulls', 'ListPrice', count(*) FILTER (WHERE ListPrice IS NULL) FROM catalog_products
UNION ALL SELECT 'catalog_products', 'nulls', 'Size', count(*) FILTER (WHERE Size IS NULL) FROM catalog_products
UNION ALL SELECT 'catalog_products', 'nulls', 'Weight', count(*) FILTER (WHERE Weight IS NULL) FROM catalog_products
UNION ALL SELECT 'catalog_products', 'nulls', 'CategoryName', count(*) FILTER (WHERE CategoryName IS NULL) FROM catalog_products
UNION ALL SELECT 'catalog_products', 'nulls', 'ModelName', count(*) FILTER (WHERE ModelName IS NULL) FROM catalog_products
UNION ALL SELECT 'catalog_products', 'nulls', 'SellStartDate', count(*) FILTER (WHERE SellStartDate IS NULL) FROM catalog_products
UNION ALL SELECT 'catalog_products', 'nulls', 'SellEndDate', count(*) FILTER (WHERE SellEndDate IS NULL) FROM catalog_products
UNION ALL SELECT 'catalog_products', 'nulls', 'DiscontinuedDate', count(*) FILTER (WHERE DiscontinuedDate IS NULL) FROM catalog_products
UNION ALL SELECT 'catalog_products', 'nulls', 'ModifiedDate', count(*) FILTER (WHERE ModifiedDate IS NULL) FROM catalog_products
UNION ALL SELECT 'catalog_products', 'duplicate_keys', 'ProductId', count(*) FILTER (WHERE n > 1) FROM (SELECT ProductId, count(*) AS n FROM catalog_products GROUP BY ProductId)
UNION ALL SELECT 'catalog_products', 'duplicate_rows', NULL, count(*) FILTER (WHERE n > 1) FROM (SELECT *, count(*) AS n FROM catalog_products GROUP BY ALL)
UNION ALL SELECT 'catalog_products', 'distinct_rows', NULL, count(*) FROM (SELECT DISTINCT * FROM catalog_products)
UNION ALL SELECT 'order_headers' AS table_name, 'rows' AS "check", NULL AS "column", count(*) AS value FROM order_headers
UNION ALL SELECT 'order_headers', 'nulls', 'SalesOrderId', count(*) FILTER (WHERE SalesOrderId IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'nulls', 'RevisionNumber', count(*) FILTER (WHERE RevisionNumber IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'nulls', 'OrderDate', count(*) FILTER (WHERE OrderDate IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'nulls', 'DueDate', count(*) FILTER (WHERE DueDate IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'nulls', 'ShipDate', count(*) FILTER (WHERE ShipDate IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'nulls', 'Status', count(*) FILTER (WHERE Status IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'nulls', 'OnlineOrderFlag', count(*) FILTER (WHERE OnlineOrderFlag IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'nulls', 'PurchaseOrderNumber', count(*) FILTER (WHERE PurchaseOrderNumber IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'nulls', 'AccountNumber', count(*) FILTER (WHERE AccountNumber IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'nulls', 'CustomerId', count(*) FILTER (WHERE CustomerId IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'nulls', 'ShipToAddressId', count(*) FILTER (WHERE ShipToAddressId IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'nulls', 'ShipMethod', count(*) FILTER (WHERE ShipMethod IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'nulls', 'SubTotal', count(*) FILTER (WHERE SubTotal IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'nulls', 'TaxAmt', count(*) FILTER (WHERE TaxAmt IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'nulls', 'Freight', count(*) FILTER (WHERE Freight IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'nulls', 'Comment', count(*) FILTER (WHERE Comment IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'nulls', 'ModifiedDate', count(*) FILTER (WHERE ModifiedDate IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'duplicate_keys', 'SalesOrderId', count(*) FILTER (WHERE n > 1) FROM (SELECT SalesOrderId, count(*) AS n FROM order_headers GROUP BY SalesOrderId)
UNION ALL SELECT 'order_headers', 'duplicate_rows', NULL, count(*) FILTER (WHERE n > 1) FROM (SELECT *, count(*) AS n FROM order_headers GROUP BY ALL)
UNION ALL SELECT 'order_headers', 'distinct_rows', NULL, count(*) FROM (SELECT DISTINCT * FROM order_headers)
UNION ALL SELECT 'order_lines' AS table_name, 'rows' AS "check", NULL AS "column", count(*) AS value FROM order_lines
UNION ALL SELECT 'order_lines', 'nulls', 'SalesOrderDetailId', count(*) FILTER (WHERE SalesOrderDetailId IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'nulls', 'SalesOrderId', count(*) FILTER (WHERE SalesOrderId IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'nulls', 'ProductId', count(*) FILTER (WHERE ProductId IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'nulls', 'OrderQty', count(*) FILTER (WHERE OrderQty IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'nulls', 'UnitPrice', count(*) FILTER (WHERE UnitPrice IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'nulls', 'UnitPriceDiscount', count(*) FILTER (WHERE UnitPriceDiscount IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'nulls', 'ModifiedDate', count(*) FILTER (WHERE ModifiedDate IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'duplicate_keys', 'SalesOrderDetailId', count(*) FILTER (WHERE n > 1) FROM (SELECT SalesOrderDetailId, count(*) AS n FROM order_lines GROUP BY SalesOrderDetailId)
UNION ALL SELECT 'order_lines', 'duplicate_rows', NULL, count(*) FILTER (WHERE n > 1) FROM (SELECT *, count(*) AS n FROM order_lines GROUP BY ALL)
UNION ALL SELECT 'order_lines', 'distinct_rows', NULL, count(*) FROM (SELECT DISTINCT * FROM order_lines)
UNION ALL SELECT 'payments' AS table_name, 'rows' AS "check", NULL AS "column", count(*) AS value FROM payments
UNION ALL SELECT 'payments', 'nulls', 'PaymentId', count(*) FILTER (WHERE PaymentId IS NULL) FROM payments
UNION ALL SELECT 'payments', 'nulls', 'SalesOrderId', count(*) FILTER (WHERE SalesOrderId IS NULL) FROM payments
UNION ALL SELECT 'payments', 'nulls', 'CustomerId', count(*) FILTER (WHERE CustomerId IS NULL) FROM payments
UNION ALL SELECT 'payments', 'nulls', 'Method', count(*) FILTER (WHERE Method IS NULL) FROM payments
UNION ALL SELECT 'payments', 'nulls', 'Amount', count(*) FILTER (WHERE Amount IS NULL) FROM payments
UNION ALL SELECT 'payments', 'nulls', 'Currency', count(*) FILTER (WHERE Currency IS NULL) FROM payments
UNION ALL SELECT 'payments', 'nulls', 'Status', count(*) FILTER (WHERE Status IS NULL) FROM payments
UNION ALL SELECT 'payments', 'nulls', 'PaidAt', count(*) FILTER (WHERE PaidAt IS NULL) FROM payments
UNION ALL SELECT 'payments', 'nulls', 'Reference', count(*) FILTER (WHERE Reference IS NULL) FROM payments
UNION ALL SELECT 'payments', 'nulls', 'ModifiedDate', count(*) FILTER (WHERE ModifiedDate IS NULL) FROM payments
UNION ALL SELECT 'payments', 'duplicate_keys', 'PaymentId', count(*) FILTER (WHERE n > 1) FROM (SELECT PaymentId, count(*) AS n FROM payments GROUP BY PaymentId)
UNION ALL SELECT 'payments', 'duplicate_rows', NULL, count(*) FILTER (WHERE n > 1) FROM (SELECT *, count(*) AS n FROM payments GROUP BY ALL)
UNION ALL SELECT 'payments', 'distinct_rows', NULL, count(*) FROM (SELECT DISTINCT * FROM payments)
