-- Distinct whole rows of the extract.
SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT CustomerId, Title, FirstName, MiddleName, LastName, CompanyName, Phone, ModifiedDate FROM crm_customers)
