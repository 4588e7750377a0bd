-- Extract rows with the names of their null columns.
SELECT CustomerId, Title, FirstName, MiddleName, LastName, CompanyName, Phone, ModifiedDate,
  list_filter([CASE WHEN CustomerId IS NULL THEN 'CustomerId' END, CASE WHEN Title IS NULL THEN 'Title' END, CASE WHEN FirstName IS NULL THEN 'FirstName' END, CASE WHEN MiddleName IS NULL THEN 'MiddleName' END, CASE WHEN LastName IS NULL THEN 'LastName' END, CASE WHEN CompanyName IS NULL THEN 'CompanyName' END, CASE WHEN Phone IS NULL THEN 'Phone' END, CASE WHEN ModifiedDate IS NULL THEN 'ModifiedDate' END], lambda x: x IS NOT NULL) AS null_columns
FROM crm_customers
