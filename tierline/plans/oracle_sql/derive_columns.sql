-- Customers with the full name added and the phone replaced by its digits.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY ModifiedDate DESC NULLS LAST,
      Title DESC NULLS LAST, FirstName DESC NULLS LAST, MiddleName DESC NULLS LAST, LastName DESC NULLS LAST,
      CompanyName DESC NULLS LAST, Phone DESC NULLS LAST) AS rn
    FROM (SELECT CustomerId, Title, FirstName, MiddleName, LastName, CompanyName, Phone, ModifiedDate,
                 '03-07-2024' AS ingestion_date, 'crm' AS source_system FROM crm_customers)) WHERE rn = 1),
trimmed AS (
  SELECT CustomerId, trim(Title, ' ') AS Title, trim(FirstName, ' ') AS FirstName,
         trim(MiddleName, ' ') AS MiddleName, trim(LastName, ' ') AS LastName,
         trim(CompanyName, ' ') AS CompanyName, trim(Phone, ' ') AS Phone, ModifiedDate, ingestion_date, source_system
  FROM latest),
cased AS (
  SELECT CustomerId, array_to_string(list_transform(string_split(lower(Title), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS Title, array_to_string(list_transform(string_split(lower(FirstName), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS FirstName, array_to_string(list_transform(string_split(lower(MiddleName), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS MiddleName, array_to_string(list_transform(string_split(lower(LastName), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS LastName,
         CompanyName, Phone, ModifiedDate, ingestion_date, source_system
  FROM trimmed)
SELECT CustomerId, Title, FirstName, MiddleName, LastName, CompanyName, ModifiedDate, ingestion_date, source_system, concat_ws(' ', coalesce(FirstName, ''), coalesce(MiddleName, ''), coalesce(LastName, '')) AS FullName, regexp_replace(Phone, '[^0-9]', '', 'g') AS phone FROM cased
