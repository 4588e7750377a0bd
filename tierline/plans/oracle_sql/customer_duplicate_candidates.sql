-- Id pairs with equal non-empty names and an equal phone (7+ digits) or e-mail.
WITH latest AS (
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
  GROUP BY ALL)
SELECT left_id, right_id,
  CASE WHEN by_phone AND by_email THEN 'both' WHEN by_phone THEN 'phone' ELSE 'email' END AS match_on
FROM pairs
