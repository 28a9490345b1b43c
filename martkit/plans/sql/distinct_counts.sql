SELECT 'InvoiceNo' AS column_name, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS distinct_values FROM order_lines
UNION ALL SELECT 'StockCode', count(DISTINCT StockCode) FROM order_lines
UNION ALL SELECT 'Quantity', count(DISTINCT Quantity) FROM order_lines
UNION ALL SELECT 'InvoiceDate', count(DISTINCT InvoiceDate) FROM order_lines
UNION ALL SELECT 'CustomerID', count(DISTINCT CustomerID) FROM order_lines
UNION ALL SELECT 'ingestion_date', count(DISTINCT ingestion_date) FROM order_lines
UNION ALL SELECT 'ingestion_hour', count(DISTINCT ingestion_hour) FROM order_lines
