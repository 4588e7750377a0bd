-- One row per SalesOrderDetailId (rows sharing one are copies).
SELECT DISTINCT * FROM order_lines
