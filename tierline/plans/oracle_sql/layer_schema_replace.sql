-- Addresses without AddressLine2, with the run's ingestion date.
SELECT AddressId, CustomerId, AddressType, AddressLine1, City, StateProvince, CountryRegion, PostalCode, ModifiedDate,
       '03-07-2024' AS ingestion_date
FROM crm_addresses
