-- Differences between the latest customer rows and their state after the change feed.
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
  FROM latest s FULL OUTER JOIN last_change c ON c.CustomerId = s.CustomerId),
later AS (SELECT * FROM merged WHERE Operation IS NULL OR Operation <> 'D'),
b AS (
  SELECT coalesce(n.CustomerId, o.CustomerId) AS CustomerId,
    CASE WHEN o.CustomerId IS NULL THEN 'I' WHEN n.CustomerId IS NULL THEN 'D' ELSE 'U' END AS Operation,
    list_filter([CASE WHEN o.Title IS DISTINCT FROM n.Title THEN 'Title' END, CASE WHEN o.FirstName IS DISTINCT FROM n.FirstName THEN 'FirstName' END, CASE WHEN o.MiddleName IS DISTINCT FROM n.MiddleName THEN 'MiddleName' END, CASE WHEN o.LastName IS DISTINCT FROM n.LastName THEN 'LastName' END, CASE WHEN o.CompanyName IS DISTINCT FROM n.CompanyName THEN 'CompanyName' END, CASE WHEN o.Phone IS DISTINCT FROM n.Phone THEN 'Phone' END, CASE WHEN o.EmailAddress IS DISTINCT FROM n.EmailAddress THEN 'EmailAddress' END, CASE WHEN o.ModifiedDate IS DISTINCT FROM n.ModifiedDate THEN 'ModifiedDate' END], lambda x: x IS NOT NULL) AS changed,
    n.Title, n.FirstName, n.MiddleName, n.LastName, n.CompanyName, n.Phone, n.EmailAddress, n.ModifiedDate
  FROM latest o FULL OUTER JOIN later n ON n.CustomerId = o.CustomerId)
SELECT CustomerId, Operation, CASE WHEN Operation = 'U' THEN changed END AS changed_columns, Title, FirstName, MiddleName, LastName, CompanyName, Phone, EmailAddress, ModifiedDate
FROM b WHERE Operation <> 'U' OR len(changed) > 0
