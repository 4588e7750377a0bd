-- Sales of a mart by order month, destination country and product category.
-- Lines are summed per order first, which leaves one distinct count over far fewer rows.
WITH order_parts AS (
  SELECT l.order_month AS month, a.CountryRegion AS country, lower(p.CategoryName) AS category, l.SalesOrderId,
         any_value(c.CustomerId) AS CustomerId, sum(l.OrderQty) AS units, sum(l.line_amount) AS revenue
  FROM IDENTIFIER(:mart || '.order_lines') l
  LEFT JOIN IDENTIFIER(:mart || '.customers') c ON c.CustomerId = l.CustomerId
  LEFT JOIN IDENTIFIER(:mart || '.addresses') a ON a.AddressId = l.ShipToAddressId
  LEFT JOIN IDENTIFIER(:mart || '.products') p ON p.ProductId = l.ProductId
  GROUP BY l.order_month, a.CountryRegion, lower(p.CategoryName), l.SalesOrderId
)
SELECT month, country, category, count(*) AS orders, count(DISTINCT CustomerId) AS customers,
       CAST(sum(units) AS bigint) AS units, CAST(coalesce(sum(revenue), 0) AS decimal(38,4)) AS revenue
FROM order_parts
GROUP BY month, country, category
