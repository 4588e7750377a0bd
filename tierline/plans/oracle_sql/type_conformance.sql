-- Values of crm_customers that do not convert to the expected types.
SELECT 'CustomerId' AS "column", 'bigint' AS actual, 'int' AS expected,
       count(*) FILTER (WHERE CustomerId IS NOT NULL AND (CustomerId < -2147483648 OR CustomerId > 2147483647)) AS bad_values
FROM crm_customers
UNION ALL SELECT 'Title', 'string', 'string', 0
UNION ALL SELECT 'FirstName', 'string', 'string', 0
UNION ALL SELECT 'LastName', 'string', 'string', 0
UNION ALL SELECT 'Phone', 'string', 'bigint',
       count(*) FILTER (WHERE Phone IS NOT NULL AND NOT (
         regexp_full_match(Phone, '[ \t\xA0]*[+-]?[0-9]+[ \t\xA0]*')
         AND TRY_CAST(trim(Phone, ' ' || chr(9) || chr(160)) AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807))
FROM crm_customers
UNION ALL SELECT 'ModifiedDate', 'timestamp_ntz', 'date', 0
UNION ALL SELECT 'Region', NULL, 'string', NULL
