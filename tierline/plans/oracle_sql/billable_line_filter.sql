-- Order lines with a positive quantity, a price and a product.
SELECT * FROM order_lines WHERE OrderQty > 0 AND UnitPrice IS NOT NULL AND ProductId IS NOT NULL
