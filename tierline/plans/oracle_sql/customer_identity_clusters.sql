-- Connected components of customer ids linked by a shared e-mail (with '@') or phone (7+ digits).
WITH RECURSIVE latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY ModifiedDate DESC NULLS LAST,
      NameStyle DESC NULLS LAST, Title DESC NULLS LAST, FirstName DESC NULLS LAST, MiddleName DESC NULLS LAST,
      LastName DESC NULLS LAST, Suffix DESC NULLS LAST, CompanyName DESC NULLS LAST, SalesPerson DESC NULLS LAST,
      EmailAddress DESC NULLS LAST, Phone DESC NULLS LAST, PasswordHash DESC NULLS LAST) AS rn
    FROM crm_customers WHERE CustomerId IS NOT NULL) WHERE rn = 1),
member AS (
  SELECT CustomerId AS id, 'e:' || lower(trim(EmailAddress, ' ' || chr(9) || chr(160))) AS g FROM latest
  WHERE contains(lower(trim(EmailAddress, ' ' || chr(9) || chr(160))), '@')
  UNION ALL
  SELECT CustomerId, 'p:' || regexp_replace(Phone, '[^0-9]', '', 'g') FROM latest
  WHERE length(regexp_replace(Phone, '[^0-9]', '', 'g')) >= 7),
edge AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM member a JOIN member b ON a.g = b.g),
reach(src, dst) AS (
  SELECT id, id FROM (SELECT CustomerId AS id FROM latest)
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edge e ON e.src = r.dst),
comp AS (SELECT src AS CustomerId, min(dst) AS cluster_id FROM reach GROUP BY src)
SELECT CustomerId, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
