-- Latest address per customer, ties by the greatest AddressId.
SELECT CustomerId, AddressId, AddressType, City, CountryRegion, PostalCode, ModifiedDate FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY ModifiedDate DESC, AddressId DESC) AS rn
  FROM crm_addresses WHERE CustomerId IS NOT NULL) WHERE rn = 1
