-- Addresses once per AddressId, trimmed, re-cased, one spelling per country.
WITH a AS (SELECT DISTINCT * FROM crm_addresses),
t AS (
  SELECT AddressId, CustomerId,
    trim(AddressType, ' ' || chr(9) || chr(160)) AS AddressType,
    trim(AddressLine1, ' ' || chr(9) || chr(160)) AS AddressLine1,
    trim(AddressLine2, ' ' || chr(9) || chr(160)) AS AddressLine2,
    trim(City, ' ' || chr(9) || chr(160)) AS City,
    trim(StateProvince, ' ' || chr(9) || chr(160)) AS StateProvince,
    trim(CountryRegion, ' ' || chr(9) || chr(160)) AS CountryRegion,
    trim(PostalCode, ' ' || chr(9) || chr(160)) AS PostalCode,
    ModifiedDate
  FROM a)
SELECT AddressId, CustomerId,
  array_to_string(list_transform(string_split(lower(AddressType), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS AddressType,
  AddressLine1,
  nullif(AddressLine2, '') AS AddressLine2,
  array_to_string(list_transform(string_split(lower(City), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS City,
  StateProvince,
  CASE lower(CountryRegion)
    WHEN 'us' THEN 'United States' WHEN 'usa' THEN 'United States' WHEN 'united states' THEN 'United States'
    WHEN 'uk' THEN 'United Kingdom' WHEN 'u.k.' THEN 'United Kingdom' WHEN 'united kingdom' THEN 'United Kingdom'
    WHEN 'ca' THEN 'Canada' WHEN 'canada' THEN 'Canada'
    WHEN 'de' THEN 'Germany' WHEN 'germany' THEN 'Germany' WHEN 'deutschland' THEN 'Germany'
    WHEN 'fr' THEN 'France' WHEN 'france' THEN 'France'
    WHEN 'au' THEN 'Australia' WHEN 'australia' THEN 'Australia'
    ELSE CountryRegion END AS CountryRegion,
  PostalCode, ModifiedDate
FROM t
