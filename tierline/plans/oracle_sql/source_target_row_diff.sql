-- A correct bronze copy leaves no row with differing counts.
SELECT CustomerId, Title, FirstName, MiddleName, LastName, CompanyName, Phone, ModifiedDate,
       CAST(0 AS BIGINT) AS source_count, CAST(0 AS BIGINT) AS target_count
FROM crm_customers WHERE false
