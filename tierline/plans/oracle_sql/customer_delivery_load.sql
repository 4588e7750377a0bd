-- Each delivered change of the feed once, with the smallest delivery that brought it.
SELECT c.ChangeSeq, d.DeliveryId, c.* EXCLUDE (ChangeSeq)
FROM (SELECT DISTINCT * FROM customer_cdc) c
JOIN (SELECT ChangeSeq, min(DeliveryId) AS DeliveryId FROM customer_cdc_deliveries GROUP BY ChangeSeq) d ON d.ChangeSeq = c.ChangeSeq
