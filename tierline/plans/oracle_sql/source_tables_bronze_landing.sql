-- Bronze row and column counts of every landed table.
SELECT 'crm_customers' AS table_name, count(*) AS rows, 15 AS columns FROM crm_customers
UNION ALL SELECT 'crm_addresses', count(*), 12 FROM crm_addresses
UNION ALL SELECT 'catalog_products', count(*), 16 FROM catalog_products
UNION ALL SELECT 'order_headers', count(*), 19 FROM order_headers
UNION ALL SELECT 'order_lines', count(*), 9 FROM order_lines
UNION ALL SELECT 'payments', count(*), 12 FROM payments
