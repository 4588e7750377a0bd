-- Quality checks of the eight-column customer extract.
WITH e AS (SELECT CustomerId, Title, FirstName, MiddleName, LastName, CompanyName, Phone, ModifiedDate FROM crm_customers),
g AS (SELECT CustomerId, Title, FirstName, MiddleName, LastName, CompanyName, Phone, ModifiedDate, count(*) AS n
      FROM e GROUP BY ALL),
k AS (SELECT CustomerId, count(*) AS n FROM e GROUP BY CustomerId)
SELECT 'rows' AS "check", NULL AS "column", count(*) AS value FROM e
UNION ALL SELECT 'nulls', 'CustomerId', count(*) FILTER (WHERE CustomerId IS NULL) FROM e
UNION ALL SELECT 'nulls', 'Title', count(*) FILTER (WHERE Title IS NULL) FROM e
UNION ALL SELECT 'nulls', 'FirstName', count(*) FILTER (WHERE FirstName IS NULL) FROM e
UNION ALL SELECT 'nulls', 'MiddleName', count(*) FILTER (WHERE MiddleName IS NULL) FROM e
UNION ALL SELECT 'nulls', 'LastName', count(*) FILTER (WHERE LastName IS NULL) FROM e
UNION ALL SELECT 'nulls', 'CompanyName', count(*) FILTER (WHERE CompanyName IS NULL) FROM e
UNION ALL SELECT 'nulls', 'Phone', count(*) FILTER (WHERE Phone IS NULL) FROM e
UNION ALL SELECT 'nulls', 'ModifiedDate', count(*) FILTER (WHERE ModifiedDate IS NULL) FROM e
UNION ALL SELECT 'duplicate_keys', 'CustomerId', count(*) FILTER (WHERE n > 1) FROM k
UNION ALL SELECT 'duplicate_rows', NULL, count(*) FILTER (WHERE n > 1) FROM g
UNION ALL SELECT 'distinct_rows', NULL, count(*) FROM g
