-- Current customers after merging the whole change feed into the latest customer rows.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY ModifiedDate DESC NULLS LAST,
      Title DESC NULLS LAST, FirstName DESC NULLS LAST, MiddleName DESC NULLS LAST,
      LastName DESC NULLS LAST, CompanyName DESC NULLS LAST, Phone DESC NULLS LAST,
      EmailAddress DESC NULLS LAST) AS rn
    FROM (SELECT CustomerId, Title, FirstName, MiddleName, LastName, CompanyName, Phone, EmailAddress, ModifiedDate
          FROM crm_customers) WHERE CustomerId IS NOT NULL) WHERE rn = 1),
last_change AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY ChangeSeq DESC) AS rn
                 FROM (SELECT DISTINCT * FROM customer_cdc)) WHERE rn = 1),
merged AS (
  SELECT coalesce(c.CustomerId, s.CustomerId) AS CustomerId,
    CASE WHEN c.CustomerId IS NULL THEN s.Title ELSE c.Title END AS Title,
    CASE WHEN c.CustomerId IS NULL THEN s.FirstName ELSE c.FirstName END AS FirstName,
    CASE WHEN c.CustomerId IS NULL THEN s.MiddleName ELSE c.MiddleName END AS MiddleName,
    CASE WHEN c.CustomerId IS NULL THEN s.LastName ELSE c.LastName END AS LastName,
    CASE WHEN c.CustomerId IS NULL THEN s.CompanyName ELSE c.CompanyName END AS CompanyName,
    CASE WHEN c.CustomerId IS NULL THEN s.Phone ELSE c.Phone END AS Phone,
    CASE WHEN c.CustomerId IS NULL THEN s.EmailAddress ELSE c.EmailAddress END AS EmailAddress,
    CASE WHEN c.CustomerId IS NULL THEN s.ModifiedDate ELSE c.ModifiedDate END AS ModifiedDate,
    c.ChangeSeq AS last_change_seq, c.Operation
  FROM latest s FULL OUTER JOIN last_change c ON c.CustomerId = s.CustomerId)
SELECT CustomerId, Title, FirstName, MiddleName, LastName, CompanyName, Phone, EmailAddress, ModifiedDate, last_change_seq
FROM merged WHERE Operation IS NULL OR Operation <> 'D'
