-- Customer keys on more than one row (null keys as one group).
SELECT CustomerId, count(*) AS count FROM crm_customers GROUP BY CustomerId HAVING count(*) > 1
