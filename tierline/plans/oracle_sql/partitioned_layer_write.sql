-- Order lines modified in 2024-03, with their month.
SELECT *, strftime(ModifiedDate, '%Y-%m') AS modified_month FROM order_lines
WHERE strftime(ModifiedDate, '%Y-%m') = '2024-03'
