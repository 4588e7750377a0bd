-- Orders whose lowest and highest revisions differ in Status.
WITH r AS (SELECT DISTINCT SalesOrderId, RevisionNumber, Status, ModifiedDate FROM order_headers),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderId ORDER BY RevisionNumber) AS rn FROM r) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderId ORDER BY RevisionNumber DESC) AS rn FROM r) WHERE rn = 1)
SELECT f.SalesOrderId, f.RevisionNumber AS first_revision, l.RevisionNumber AS last_revision,
  f.Status AS first_status, l.Status AS last_status,
  CAST(floor((epoch_us(l.ModifiedDate) - epoch_us(f.ModifiedDate)) / 86400000000.0) AS BIGINT) AS changed_days
FROM f JOIN l ON f.SalesOrderId = l.SalesOrderId
WHERE f.RevisionNumber <> l.RevisionNumber AND f.Status <> l.Status
