-- Order lines breaking any load rule, with every rule they break in rule order.
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY SalesOrderDetailId ORDER BY SalesOrderDetailId) AS copy_no FROM order_lines),
tagged AS (
  SELECT SalesOrderDetailId, SalesOrderId, ProductId, OrderQty, UnitPrice, UnitPriceDiscount, ModifiedDate,
    list_filter([
      CASE WHEN ProductId IS NULL THEN 'null_product' END,
      CASE WHEN ProductId IS NOT NULL AND ProductId NOT IN (SELECT ProductId FROM catalog_products) THEN 'unknown_product' END,
      CASE WHEN UnitPrice IS NULL THEN 'null_price' END,
      CASE WHEN OrderQty <= 0 THEN 'bad_quantity' END,
      CASE WHEN SalesOrderId NOT IN (SELECT SalesOrderId FROM order_headers) THEN 'unknown_order' END,
      CASE WHEN copy_no > 1 THEN 'repeat' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM l)
SELECT * FROM tagged WHERE len(failed_rules) > 0
