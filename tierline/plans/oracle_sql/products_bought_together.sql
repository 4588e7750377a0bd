-- The five products most often found in the same orders as each product.
WITH b AS (SELECT DISTINCT SalesOrderId, ProductId FROM order_lines WHERE ProductId IS NOT NULL),
n AS (SELECT ProductId, count(*) AS all_orders FROM b GROUP BY ProductId),
p AS (SELECT x.ProductId, y.ProductId AS other_product_id, count(*) AS orders
      FROM b x JOIN b y ON y.SalesOrderId = x.SalesOrderId AND y.ProductId <> x.ProductId GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ProductId ORDER BY orders DESC, other_product_id) AS rank FROM p)
SELECT r.ProductId, CAST(r.rank AS INT) AS rank, r.other_product_id, r.orders, r.orders / n.all_orders AS share
FROM r JOIN n ON n.ProductId = r.ProductId WHERE r.rank <= 5
