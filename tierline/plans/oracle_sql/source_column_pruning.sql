-- The eight extract columns of every customer row.
SELECT CustomerId, Title, FirstName, MiddleName, LastName, CompanyName, Phone, ModifiedDate FROM crm_customers
