-- One master record per person; ids are one person when a chain of duplicate pairs links them.
WITH RECURSIVE latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY ModifiedDate DESC NULLS LAST,
      NameStyle DESC NULLS LAST, Title DESC NULLS LAST, FirstName DESC NULLS LAST, MiddleName DESC NULLS LAST,
      LastName DESC NULLS LAST, Suffix DESC NULLS LAST, CompanyName DESC NULLS LAST, SalesPerson DESC NULLS LAST,
      EmailAddress DESC NULLS LAST, Phone DESC NULLS LAST, PasswordHash DESC NULLS LAST) AS rn
    FROM crm_customers WHERE CustomerId IS NOT NULL) WHERE rn = 1),
p AS (
  SELECT CustomerId,
    CASE WHEN coalesce(lower(trim(FirstName, ' ' || chr(9) || chr(160))), '') = ''
           OR coalesce(lower(trim(LastName, ' ' || chr(9) || chr(160))), '') = '' THEN ''
         ELSE lower(trim(FirstName, ' ' || chr(9) || chr(160))) || ' ' || lower(trim(LastName, ' ' || chr(9) || chr(160))) END AS name,
    lower(trim(EmailAddress, ' ' || chr(9) || chr(160))) AS email,
    regexp_replace(Phone, '[^0-9]', '', 'g') AS phone
  FROM latest),
pairs AS (
  SELECT a.CustomerId AS left_id, b.CustomerId AS right_id,
    bool_or(a.phone = b.phone AND length(a.phone) >= 7) AS by_phone,
    bool_or(a.email = b.email) AS by_email
  FROM p a JOIN p b ON a.name = b.name AND a.CustomerId < b.CustomerId
  WHERE a.name <> '' AND ((a.phone = b.phone AND length(a.phone) >= 7) OR a.email = b.email)
  GROUP BY ALL),
edge AS (SELECT left_id AS src, right_id AS dst FROM pairs UNION ALL SELECT right_id, left_id FROM pairs),
reach(src, dst) AS (
  SELECT CustomerId, CustomerId FROM latest
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edge e ON e.src = r.dst),
m AS (SELECT src AS CustomerId, min(dst) AS master_id FROM reach GROUP BY src),
c AS (SELECT m.master_id, m.CustomerId, l.ModifiedDate, p.email, p.phone AS phone_digits,
        CASE WHEN email IS NULL THEN NULL
       ELSE regexp_full_match(email, '[^@\s\xA0]+@[^@\s\xA0]*[^@\s\xA0]\.[^@\s\xA0]+') END AS email_valid,
        length(p.phone) BETWEEN 7 AND 15 AS phone_valid
      FROM m JOIN latest l ON l.CustomerId = m.CustomerId JOIN p ON p.CustomerId = m.CustomerId),
cur AS (SELECT SalesOrderId, CustomerId FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderId ORDER BY RevisionNumber DESC) AS rn
                                              FROM order_headers) WHERE rn = 1),
n AS (SELECT m.master_id, count(*) AS orders FROM cur JOIN m ON m.CustomerId = cur.CustomerId GROUP BY m.master_id)
SELECT c.master_id, count(*) AS members,
  first(email ORDER BY ModifiedDate DESC NULLS LAST, CustomerId) FILTER (WHERE email_valid) AS email,
  first(phone_digits ORDER BY ModifiedDate DESC NULLS LAST, CustomerId) FILTER (WHERE phone_valid) AS phone_digits,
  coalesce(any_value(n.orders), 0) AS orders
FROM c LEFT JOIN n ON n.master_id = c.master_id GROUP BY c.master_id
