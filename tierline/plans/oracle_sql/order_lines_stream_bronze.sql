-- Every order line with its audit columns.
SELECT *, '03-07-2024' AS ingestion_date, 'crm' AS source_system FROM order_lines
