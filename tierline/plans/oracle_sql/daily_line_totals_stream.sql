-- Distinct order lines per day of modification, with units and amounts.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(ModifiedDate AS DATE) AS day, count(*) AS lines, sum(OrderQty) AS units,
  coalesce(sum(round(CAST(CAST(CAST(OrderQty AS DECIMAL(10,0)) * UnitPrice AS DECIMAL(27,4)) * CAST(1 - UnitPriceDiscount AS DECIMAL(10,4)) AS DECIMAL(38,8)), 4)), 0) AS amount
FROM l GROUP BY ALL
