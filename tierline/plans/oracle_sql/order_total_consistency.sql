-- Current orders whose SubTotal disagrees with their distinct lines.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderId ORDER BY RevisionNumber DESC) AS rn FROM order_headers) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM order_lines),
t AS (SELECT SalesOrderId, sum(round(CAST(CAST(CAST(OrderQty AS DECIMAL(10,0)) * UnitPrice AS DECIMAL(27,4)) * CAST(1 - UnitPriceDiscount AS DECIMAL(10,4)) AS DECIMAL(38,8)), 4)) AS line_subtotal, count(*) FILTER (WHERE UnitPrice IS NULL) AS null_price_lines
      FROM l GROUP BY SalesOrderId)
SELECT c.SalesOrderId, c.SubTotal AS header_subtotal, t.line_subtotal,
  c.SubTotal - t.line_subtotal AS difference, coalesce(t.null_price_lines, 0) AS null_price_lines
FROM cur c LEFT JOIN t ON t.SalesOrderId = c.SalesOrderId
WHERE t.line_subtotal IS NULL OR t.line_subtotal <> c.SubTotal
