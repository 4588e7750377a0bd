-- Payments once per PaymentId with normalized method, status and currency.
SELECT PaymentId, SalesOrderId, CustomerId,
  replace(lower(trim(Method, ' ' || chr(9) || chr(160))), ' ', '_') AS Method,
  Amount,
  upper(trim(Currency, ' ' || chr(9) || chr(160))) AS Currency,
  lower(trim(Status, ' ' || chr(9) || chr(160))) AS Status,
  PaidAt, Reference, ModifiedDate
FROM (SELECT DISTINCT * FROM payments)
