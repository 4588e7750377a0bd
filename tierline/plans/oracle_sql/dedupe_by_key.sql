-- Latest version per customer key of the stamped extract.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY ModifiedDate DESC NULLS LAST,
      Title DESC NULLS LAST, FirstName DESC NULLS LAST, MiddleName DESC NULLS LAST, LastName DESC NULLS LAST,
      CompanyName DESC NULLS LAST, Phone DESC NULLS LAST) AS rn
    FROM (SELECT CustomerId, Title, FirstName, MiddleName, LastName, CompanyName, Phone, ModifiedDate,
                 '03-07-2024' AS ingestion_date, 'crm' AS source_system FROM crm_customers)) WHERE rn = 1)
SELECT * FROM latest
