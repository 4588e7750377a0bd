-- Column position, name, Spark type, nullability as read, and null count of crm_customers.
SELECT 1 AS position, 'CustomerId' AS "column", 'bigint' AS type, true AS nullable, count(*) FILTER (WHERE CustomerId IS NULL) AS nulls FROM crm_customers
UNION ALL SELECT 2, 'NameStyle', 'boolean', true, count(*) FILTER (WHERE NameStyle IS NULL) FROM crm_customers
UNION ALL SELECT 3, 'Title', 'string', true, count(*) FILTER (WHERE Title IS NULL) FROM crm_customers
UNION ALL SELECT 4, 'FirstName', 'string', true, count(*) FILTER (WHERE FirstName IS NULL) FROM crm_customers
UNION ALL SELECT 5, 'MiddleName', 'string', true, count(*) FILTER (WHERE MiddleName IS NULL) FROM crm_customers
UNION ALL SELECT 6, 'LastName', 'string', true, count(*) FILTER (WHERE LastName IS NULL) FROM crm_customers
UNION ALL SELECT 7, 'Suffix', 'string', true, count(*) FILTER (WHERE Suffix IS NULL) FROM crm_customers
UNION ALL SELECT 8, 'CompanyName', 'string', true, count(*) FILTER (WHERE CompanyName IS NULL) FROM crm_customers
UNION ALL SELECT 9, 'SalesPerson', 'string', true, count(*) FILTER (WHERE SalesPerson IS NULL) FROM crm_customers
UNION ALL SELECT 10, 'EmailAddress', 'string', true, count(*) FILTER (WHERE EmailAddress IS NULL) FROM crm_customers
UNION ALL SELECT 11, 'Phone', 'string', true, count(*) FILTER (WHERE Phone IS NULL) FROM crm_customers
UNION ALL SELECT 12, 'PasswordHash', 'string', true, count(*) FILTER (WHERE PasswordHash IS NULL) FROM crm_customers
UNION ALL SELECT 13, 'ModifiedDate', 'timestamp_ntz', true, count(*) FILTER (WHERE ModifiedDate IS NULL) FROM crm_customers
