-- Rows of the customer extract.
SELECT count(*) AS rows FROM crm_customers
