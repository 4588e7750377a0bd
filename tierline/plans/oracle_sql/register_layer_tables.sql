-- Rows read through each registered customer layer name.
SELECT 'bronze' AS table_name, count(*) AS rows FROM crm_customers
UNION ALL SELECT 'silver', count(DISTINCT coalesce(CAST(CustomerId AS VARCHAR), 'null')) FROM crm_customers
UNION ALL SELECT 'gold', count(DISTINCT coalesce(CAST(CustomerId AS VARCHAR), 'null')) FROM crm_customers
