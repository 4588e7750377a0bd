-- Gold order headers: one current row per order, trimmed text, audit columns and active status.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderId ORDER BY RevisionNumber DESC) AS rn FROM order_headers) WHERE rn = 1)
SELECT SalesOrderId, RevisionNumber, OrderDate, DueDate, ShipDate, Status, OnlineOrderFlag,
  trim(PurchaseOrderNumber, ' ') AS PurchaseOrderNumber, trim(AccountNumber, ' ') AS AccountNumber,
  CustomerId, ShipToAddressId, trim(ShipMethod, ' ') AS ShipMethod, SubTotal, TaxAmt, Freight,
  trim(Comment, ' ') AS Comment, ModifiedDate,
  '03-07-2024' AS ingestion_date, TIMESTAMP '2024-07-03 12:00:00' AS processed_timestamp,
  'crm' AS source_system, 'Active' AS record_status
FROM cur
