-- Whole extract rows occurring more than once.
SELECT CustomerId, Title, FirstName, MiddleName, LastName, CompanyName, Phone, ModifiedDate, count(*) AS count
FROM crm_customers GROUP BY ALL HAVING count(*) > 1
