-- Customer values valid at 2024-01-01 00:00:00 according to the version history.
WITH c AS (SELECT DISTINCT * FROM customer_cdc),
n AS (SELECT *, lead(CommitTime) OVER (PARTITION BY CustomerId ORDER BY ChangeSeq) AS valid_to FROM c)
SELECT CustomerId, ChangeSeq, Title, FirstName, MiddleName, LastName, CompanyName, Phone, EmailAddress
FROM n WHERE Operation <> 'D' AND CommitTime <= TIMESTAMP '2024-01-01 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-01-01 00:00:00')
