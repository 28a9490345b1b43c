WITH stats AS (
  SELECT 'customer_snapshots' AS table_name, count(*) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_snapshots)) AS distinct_rows,
         [count(*) FILTER (WHERE CustomerID IS NULL OR trim(CustomerID, ' ') = ''),
          count(*) FILTER (WHERE Country IS NULL OR trim(Country, ' ') = ''),
          count(*) FILTER (WHERE ingestion_date IS NULL)] AS blanks,
         ['CustomerID', 'Country', 'ingestion_date'] AS cols,
         ['string', 'string', 'date'] AS types
  FROM customer_snapshots
  UNION ALL
  SELECT 'product_snapshots', count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM product_snapshots)),
         [count(*) FILTER (WHERE StockCode IS NULL OR trim(StockCode, ' ') = ''),
          count(*) FILTER (WHERE Description IS NULL OR trim(Description, ' ') = ''),
          count(*) FILTER (WHERE UnitPrice IS NULL OR trim(UnitPrice, ' ') = ''),
          count(*) FILTER (WHERE ingestion_date IS NULL)],
         ['StockCode', 'Description', 'UnitPrice', 'ingestion_date'],
         ['string', 'string', 'string', 'date']
  FROM product_snapshots
  UNION ALL
  SELECT 'order_lines', count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)),
         [count(*) FILTER (WHERE InvoiceNo IS NULL OR trim(InvoiceNo, ' ') = ''),
          count(*) FILTER (WHERE StockCode IS NULL OR trim(StockCode, ' ') = ''),
          count(*) FILTER (WHERE Quantity IS NULL OR trim(Quantity, ' ') = ''),
          count(*) FILTER (WHERE InvoiceDate IS NULL OR trim(InvoiceDate, ' ') = ''),
          count(*) FILTER (WHERE CustomerID IS NULL OR trim(CustomerID, ' ') = ''),
          count(*) FILTER (WHERE ingestion_date IS NULL),
          count(*) FILTER (WHERE ingestion_hour IS NULL)],
         ['InvoiceNo', 'StockCode', 'Quantity', 'InvoiceDate', 'CustomerID', 'ingestion_date', 'ingestion_hour'],
         ['string', 'string', 'string', 'string', 'string', 'date', 'int']
  FROM order_lines
)
SELECT table_name, cols[i] AS column_name, CAST(i AS INTEGER) AS position, types[i] AS data_type,
       CAST(row_count AS BIGINT) AS row_count, CAST(len(cols) AS INTEGER) AS column_count,
       CAST(blanks[i] AS BIGINT) AS null_or_blank, CAST(row_count - distinct_rows AS BIGINT) AS duplicate_rows
FROM stats, range(1, 8) r(i) WHERE i <= len(cols)
