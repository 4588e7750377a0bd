-- First incremental extract: every customer row with a modification time, stamped for bronze.
SELECT CustomerId, Title, FirstName, MiddleName, LastName, CompanyName, Phone, ModifiedDate,
       '03-07-2024' AS ingestion_date, 'crm' AS source_system
FROM crm_customers WHERE ModifiedDate IS NOT NULL
