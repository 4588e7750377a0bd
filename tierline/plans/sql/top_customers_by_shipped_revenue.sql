-- Customers with the most shipped revenue in year :year, top :k, over the registered gold tables.
-- ORDER BY ... LIMIT runs as a per-partition top-k, so only k rows per partition are merged.
WITH shipped AS (
  SELECT CustomerId, count(*) AS orders, sum(SubTotal) AS revenue
  FROM gold.order_headers
  WHERE Status = 5 AND year(OrderDate) = :year AND CustomerId IS NOT NULL
  GROUP BY CustomerId
),
top AS (
  SELECT CustomerId, orders, revenue FROM shipped
  ORDER BY revenue DESC, CustomerId ASC
  LIMIT :k
)
SELECT CAST(row_number() OVER (ORDER BY t.revenue DESC, t.CustomerId ASC) AS INT) AS rank,
       t.CustomerId, c.Master_full_name, t.orders, t.revenue
FROM top t
LEFT JOIN (SELECT CustomerId, Master_full_name FROM gold.customer WHERE CustomerId IS NOT NULL) c
  ON c.CustomerId = t.CustomerId
