-- Normalized e-mail and phone of each customer's latest row, with usability flags.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY ModifiedDate DESC NULLS LAST,
      NameStyle DESC NULLS LAST, Title DESC NULLS LAST, FirstName DESC NULLS LAST, MiddleName DESC NULLS LAST,
      LastName DESC NULLS LAST, Suffix DESC NULLS LAST, CompanyName DESC NULLS LAST, SalesPerson DESC NULLS LAST,
      EmailAddress DESC NULLS LAST, Phone DESC NULLS LAST, PasswordHash DESC NULLS LAST) AS rn
    FROM crm_customers WHERE CustomerId IS NOT NULL) WHERE rn = 1),
c AS (
  SELECT CustomerId, lower(trim(EmailAddress, ' ' || chr(9) || chr(160))) AS email,
         regexp_replace(Phone, '[^0-9]', '', 'g') AS phone_digits
  FROM latest)
SELECT CustomerId, email,
  CASE WHEN email IS NULL THEN NULL
       ELSE regexp_full_match(email, '[^@\s\xA0]+@[^@\s\xA0]*[^@\s\xA0]\.[^@\s\xA0]+') END AS email_valid,
  phone_digits,
  CASE WHEN phone_digits IS NULL THEN NULL ELSE length(phone_digits) BETWEEN 7 AND 15 END AS phone_valid
FROM c
