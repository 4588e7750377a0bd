-- Monthly statement per customer: opening balance, charges, payments, closing balance.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderId ORDER BY RevisionNumber DESC) AS rn
                 FROM order_headers) WHERE rn = 1 AND CustomerId IS NOT NULL),
p AS (SELECT DISTINCT PaymentId, SalesOrderId, Amount, PaidAt FROM payments
  WHERE lower(trim(Status, ' ' || chr(9) || chr(160))) IN ('captured', 'refunded')
    AND upper(trim(Currency, ' ' || chr(9) || chr(160))) = 'USD'),
b AS (
  SELECT CustomerId, strftime(OrderDate, '%Y-%m') AS month, 1 AS o, 0 AS n,
    CAST(floor((SubTotal + TaxAmt + Freight) * 100) AS DECIMAL(30,0)) AS charged, CAST(0 AS DECIMAL(30,4)) AS paid
  FROM cur WHERE Status NOT IN (4, 6)
  UNION ALL
  SELECT c.CustomerId, strftime(p.PaidAt, '%Y-%m'), 0, 1, 0, p.Amount FROM p JOIN cur c USING (SalesOrderId)),
m AS (
  SELECT CustomerId, month, CAST(sum(o) AS BIGINT) AS orders, CAST(sum(charged) * 0.01 AS DECIMAL(38,4)) AS charged,
    CAST(sum(n) AS BIGINT) AS payments, CAST(sum(paid) AS DECIMAL(38,4)) AS paid
  FROM b GROUP BY ALL)
SELECT CustomerId, month,
  coalesce(sum(charged - paid) OVER (PARTITION BY CustomerId ORDER BY month
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening,
  orders, charged, payments, paid,
  sum(charged - paid) OVER (PARTITION BY CustomerId ORDER BY month) AS closing
FROM m
