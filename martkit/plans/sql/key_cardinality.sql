SELECT 'customer_snapshots' AS table_name, 'CustomerID' AS key_column, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT CustomerID) + max(CASE WHEN CustomerID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys,
       CAST(count(*) - count(DISTINCT CustomerID) - max(CASE WHEN CustomerID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE CustomerID IS NULL) AS BIGINT) AS null_rows
FROM customer_snapshots
UNION ALL
SELECT 'product_snapshots', 'StockCode', count(*),
       count(DISTINCT StockCode) + max(CASE WHEN StockCode IS NULL THEN 1 ELSE 0 END),
       count(*) - count(DISTINCT StockCode) - max(CASE WHEN StockCode IS NULL THEN 1 ELSE 0 END),
       count(*) FILTER (WHERE StockCode IS NULL)
FROM product_snapshots
UNION ALL
SELECT 'order_lines', 'InvoiceNo', count(*),
       count(DISTINCT InvoiceNo) + max(CASE WHEN InvoiceNo IS NULL THEN 1 ELSE 0 END),
       count(*) - count(DISTINCT InvoiceNo) - max(CASE WHEN InvoiceNo IS NULL THEN 1 ELSE 0 END),
       count(*) FILTER (WHERE InvoiceNo IS NULL)
FROM order_lines
UNION ALL
SELECT 'order_lines', 'StockCode', count(*),
       count(DISTINCT StockCode) + max(CASE WHEN StockCode IS NULL THEN 1 ELSE 0 END),
       count(*) - count(DISTINCT StockCode) - max(CASE WHEN StockCode IS NULL THEN 1 ELSE 0 END),
       count(*) FILTER (WHERE StockCode IS NULL)
FROM order_lines
UNION ALL
SELECT 'order_lines', 'CustomerID', count(*),
       count(DISTINCT CustomerID) + max(CASE WHEN CustomerID IS NULL THEN 1 ELSE 0 END),
       count(*) - count(DISTINCT CustomerID) - max(CASE WHEN CustomerID IS NULL THEN 1 ELSE 0 END),
       count(*) FILTER (WHERE CustomerID IS NULL)
FROM order_lines
