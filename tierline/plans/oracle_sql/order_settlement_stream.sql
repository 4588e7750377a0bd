-- The first payment with which each current order is fully paid.
WITH cur AS (SELECT SalesOrderId, floor((SubTotal + TaxAmt + Freight) * 100) / 100 AS owed
             FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderId ORDER BY RevisionNumber DESC) AS rn FROM order_headers) WHERE rn = 1),
p AS (SELECT DISTINCT PaymentId, SalesOrderId, Amount, PaidAt FROM payments
      WHERE lower(trim(Status, ' ' || chr(9) || chr(160))) IN ('captured', 'refunded')
        AND upper(trim(Currency, ' ' || chr(9) || chr(160))) = 'USD'),
r AS (SELECT *, sum(Amount) OVER w AS paid, count(*) OVER w AS n FROM p
      WINDOW w AS (PARTITION BY SalesOrderId ORDER BY PaidAt, PaymentId ROWS UNBOUNDED PRECEDING)),
s AS (SELECT cur.SalesOrderId, CAST(cur.owed AS DECIMAL(38,4)) AS owed, r.paid, r.n, r.PaidAt,
        row_number() OVER (PARTITION BY cur.SalesOrderId ORDER BY r.n) AS k
      FROM cur JOIN r ON r.SalesOrderId = cur.SalesOrderId AND r.paid >= cur.owed)
SELECT SalesOrderId, owed, paid, n AS payments, PaidAt AS settled_at FROM s WHERE k = 1
