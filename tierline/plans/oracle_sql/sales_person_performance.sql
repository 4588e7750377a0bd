-- Shipped revenue per sales person of the customer's latest row and order year.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderId ORDER BY RevisionNumber DESC) AS rn FROM order_headers) WHERE rn = 1),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY ModifiedDate DESC NULLS LAST,
      NameStyle DESC NULLS LAST, Title DESC NULLS LAST, FirstName DESC NULLS LAST, MiddleName DESC NULLS LAST,
      LastName DESC NULLS LAST, Suffix DESC NULLS LAST, CompanyName DESC NULLS LAST, SalesPerson DESC NULLS LAST,
      EmailAddress DESC NULLS LAST, Phone DESC NULLS LAST, PasswordHash DESC NULLS LAST) AS rn
    FROM crm_customers WHERE CustomerId IS NOT NULL) WHERE rn = 1)
SELECT s.SalesPerson AS sales_person, CAST(year(c.OrderDate) AS INT) AS order_year, count(*) AS orders,
  count(DISTINCT c.CustomerId) AS customers, sum(c.SubTotal) AS revenue
FROM cur c LEFT JOIN latest s ON s.CustomerId = c.CustomerId
WHERE c.Status = 5 GROUP BY ALL
