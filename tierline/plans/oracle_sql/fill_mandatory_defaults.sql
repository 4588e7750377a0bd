-- Nulls in CompanyName, Phone and ModifiedDate replaced by their defaults.
SELECT CustomerId, NameStyle, Title, FirstName, MiddleName, LastName, Suffix,
       coalesce(CompanyName, 'Unknown') AS CompanyName, SalesPerson, EmailAddress,
       coalesce(Phone, 'n/a') AS Phone, PasswordHash,
       coalesce(ModifiedDate, TIMESTAMP '1900-01-01 00:00:00') AS ModifiedDate
FROM crm_customers
