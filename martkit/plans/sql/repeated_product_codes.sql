SELECT StockCode AS stock_code, ingestion_date, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT Description) AS BIGINT) AS descriptions,
       CAST(count(DISTINCT UnitPrice) AS BIGINT) AS prices
FROM product_snapshots WHERE StockCode IS NOT NULL
GROUP BY StockCode, ingestion_date HAVING count(*) >= 2
