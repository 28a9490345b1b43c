SELECT s.StockCode, s.Description, s.UnitPrice, s.ingestion_date
FROM silver_products s
JOIN (SELECT StockCode, ingestion_date FROM silver_products WHERE StockCode IS NOT NULL
      GROUP BY StockCode, ingestion_date HAVING count(DISTINCT UnitPrice) = 2) q
  ON q.StockCode = s.StockCode AND q.ingestion_date = s.ingestion_date
