-- Gold customers: silver with the titled full name and an active status.
WITH silver AS (
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY ModifiedDate DESC NULLS LAST,
      Title DESC NULLS LAST, FirstName DESC NULLS LAST, MiddleName DESC NULLS LAST, LastName DESC NULLS LAST,
      CompanyName DESC NULLS LAST, Phone DESC NULLS LAST) AS rn
    FROM crm_customers) WHERE rn = 1
),
trimmed AS (
  SELECT CustomerId, trim(Title, ' ') AS Title, trim(FirstName, ' ') AS FirstName,
         trim(MiddleName, ' ') AS MiddleName, trim(LastName, ' ') AS LastName,
         trim(CompanyName, ' ') AS CompanyName, trim(Phone, ' ') AS Phone
  FROM latest
),
cased AS (
  SELECT CustomerId,
    array_to_string(list_transform(string_split(lower(Title), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS Title,
    array_to_string(list_transform(string_split(lower(FirstName), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS FirstName,
    array_to_string(list_transform(string_split(lower(MiddleName), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS MiddleName,
    array_to_string(list_transform(string_split(lower(LastName), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS LastName,
    CompanyName, Phone
  FROM trimmed
)
SELECT CustomerId, Title,
       concat_ws(' ', coalesce(FirstName, ''), coalesce(MiddleName, ''), coalesce(LastName, '')) AS FullName,
       CompanyName, regexp_replace(Phone, '[^0-9]', '', 'g') AS phone,
       '03-07-2024' AS ingestion_date, TIMESTAMP '2024-07-03 12:00:00' AS processed_timestamp, 'crm' AS source_system
FROM cased
)
SELECT CustomerId, Title, concat_ws(' ', Title, FullName) AS Master_full_name, CompanyName, phone,
       ingestion_date, processed_timestamp, source_system, 'Active' AS record_status
FROM silver
