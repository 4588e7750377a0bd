-- Nulls per extract column.
SELECT count(*) FILTER (WHERE CustomerId IS NULL) AS CustomerId, count(*) FILTER (WHERE Title IS NULL) AS Title, count(*) FILTER (WHERE FirstName IS NULL) AS FirstName, count(*) FILTER (WHERE MiddleName IS NULL) AS MiddleName, count(*) FILTER (WHERE LastName IS NULL) AS LastName, count(*) FILTER (WHERE CompanyName IS NULL) AS CompanyName, count(*) FILTER (WHERE Phone IS NULL) AS Phone, count(*) FILTER (WHERE ModifiedDate IS NULL) AS ModifiedDate FROM crm_customers
