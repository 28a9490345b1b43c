SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, CAST(sum(n) AS BIGINT) AS raw_rows,
       CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT InvoiceNo, StockCode, count(*) AS n FROM order_lines
      GROUP BY InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID)
GROUP BY InvoiceNo, StockCode HAVING sum(n) >= 2
