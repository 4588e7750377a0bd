-- The customer extract in contract order and types.
SELECT CustomerId, Title, FirstName, MiddleName, LastName, CompanyName, Phone, ModifiedDate FROM crm_customers
