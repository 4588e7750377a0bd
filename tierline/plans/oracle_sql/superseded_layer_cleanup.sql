-- What remains stored under the customer layers: the newest load only.
SELECT 'bronze' AS layer, 'crm' AS source_system, count(*) AS rows FROM crm_customers
UNION ALL
SELECT layer, 'crm', (SELECT count(*) FROM (SELECT DISTINCT CustomerId FROM crm_customers)) FROM (VALUES ('silver'), ('gold')) AS t(layer)
