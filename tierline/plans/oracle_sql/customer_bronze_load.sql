-- Bronze customers: the eight extract columns, the run date as dd-MM-yyyy and the source label.
SELECT CustomerId, Title, FirstName, MiddleName, LastName, CompanyName, Phone, ModifiedDate,
       '03-07-2024' AS ingestion_date, 'crm' AS source_system
FROM crm_customers
