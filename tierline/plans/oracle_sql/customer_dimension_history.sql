-- Every distinct version of each customer with its validity interval.
WITH v AS (SELECT DISTINCT * FROM crm_customers WHERE CustomerId IS NOT NULL),
n AS (
  SELECT *, row_number() OVER w AS version, lead(ModifiedDate) OVER w AS valid_to
  FROM v
  WINDOW w AS (PARTITION BY CustomerId ORDER BY ModifiedDate ASC NULLS FIRST, NameStyle ASC NULLS FIRST,
               Title ASC NULLS FIRST, FirstName ASC NULLS FIRST, MiddleName ASC NULLS FIRST, LastName ASC NULLS FIRST,
               Suffix ASC NULLS FIRST, CompanyName ASC NULLS FIRST, SalesPerson ASC NULLS FIRST,
               EmailAddress ASC NULLS FIRST, Phone ASC NULLS FIRST, PasswordHash ASC NULLS FIRST))
SELECT CustomerId, CAST(version AS INT) AS version, Title, FirstName, MiddleName, LastName, Suffix, CompanyName,
       SalesPerson, EmailAddress, Phone, ModifiedDate AS valid_from, valid_to, version = max(version) OVER (PARTITION BY CustomerId) AS is_current
FROM n
