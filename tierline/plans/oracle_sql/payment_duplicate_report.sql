-- Payments whose notifications differ in status or amount.
WITH n AS (SELECT DISTINCT NotificationId, PaymentId, lower(trim(Status, ' ' || chr(9) || chr(160))) AS Status, Amount, ReceivedAt
           FROM payment_notifications),
r AS (SELECT *, row_number() OVER (PARTITION BY PaymentId ORDER BY ReceivedAt, NotificationId) AS up,
        row_number() OVER (PARTITION BY PaymentId ORDER BY ReceivedAt DESC, NotificationId DESC) AS down FROM n)
SELECT PaymentId, count(*) AS notifications, count(DISTINCT Status) AS statuses, count(DISTINCT Amount) AS amounts,
  max(CASE WHEN up = 1 THEN Status END) AS first_status, max(CASE WHEN down = 1 THEN Status END) AS last_status,
  max(CASE WHEN up = 1 THEN Amount END) AS first_amount, max(CASE WHEN down = 1 THEN Amount END) AS last_amount,
  min(ReceivedAt) AS first_received, max(ReceivedAt) AS last_received
FROM r GROUP BY PaymentId HAVING count(DISTINCT Status) > 1 OR count(DISTINCT Amount) > 1
