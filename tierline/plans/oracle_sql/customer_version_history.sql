-- Every insert or update of the change feed as a version with its validity interval.
WITH c AS (SELECT DISTINCT * FROM customer_cdc),
n AS (SELECT *, lead(CommitTime) OVER (PARTITION BY CustomerId ORDER BY ChangeSeq) AS valid_to FROM c)
SELECT CustomerId, CAST(row_number() OVER (PARTITION BY CustomerId ORDER BY ChangeSeq) AS INT) AS version,
  ChangeSeq, Operation, Title, FirstName, MiddleName, LastName, CompanyName, Phone, EmailAddress,
  CommitTime AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM n WHERE Operation <> 'D'
