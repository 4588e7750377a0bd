-- Lines per order month modified more than one whole day after the order.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderId ORDER BY RevisionNumber DESC) AS rn
                 FROM order_headers) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM order_lines),
j AS (SELECT strftime(c.OrderDate, '%Y-%m') AS month,
             CAST(floor((epoch_us(l.ModifiedDate) - epoch_us(c.OrderDate)) / 86400000000.0) AS BIGINT) AS lag_days
      FROM l JOIN cur c ON c.SalesOrderId = l.SalesOrderId)
SELECT month, count(*) AS lines, count(*) FILTER (WHERE lag_days > 1) AS late_lines, max(lag_days) AS max_lag_days
FROM j GROUP BY month
