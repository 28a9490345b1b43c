SELECT 'order_lines' AS source, 'InvoiceNo' AS column_name, ingestion_date, InvoiceNo AS raw_value
FROM order_lines WHERE InvoiceNo IS NULL OR trim(InvoiceNo, ' ') = ''
UNION ALL
SELECT 'order_lines', 'StockCode', ingestion_date, StockCode
FROM order_lines WHERE StockCode IS NULL OR trim(StockCode, ' ') = ''
UNION ALL
SELECT 'product_snapshots', 'StockCode', ingestion_date, StockCode
FROM product_snapshots WHERE StockCode IS NULL OR trim(StockCode, ' ') = ''
