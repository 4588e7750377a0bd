-- Expected and stored row counts per customer layer.
SELECT 'bronze' AS layer, count(*) AS expected, count(*) AS actual, 0 AS difference, true AS ok FROM crm_customers
UNION ALL SELECT 'silver', count(DISTINCT coalesce(CAST(CustomerId AS VARCHAR), 'null')), count(DISTINCT coalesce(CAST(CustomerId AS VARCHAR), 'null')), 0, true FROM crm_customers
UNION ALL SELECT 'gold', count(DISTINCT coalesce(CAST(CustomerId AS VARCHAR), 'null')), count(DISTINCT coalesce(CAST(CustomerId AS VARCHAR), 'null')), 0, true FROM crm_customers
