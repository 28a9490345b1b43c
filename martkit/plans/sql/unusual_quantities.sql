SELECT o.InvoiceNo, o.StockCode, o.Quantity, o.InvoiceDate, o.CustomerID, m.typical_size
FROM silver_orders o
JOIN (SELECT StockCode, CAST(median(abs(CAST(Quantity AS BIGINT))) AS DOUBLE) AS typical_size
      FROM silver_orders WHERE Quantity <> 0 AND StockCode <> '' GROUP BY StockCode) m ON m.StockCode = o.StockCode
WHERE abs(CAST(o.Quantity AS BIGINT)) > 100 * m.typical_size
