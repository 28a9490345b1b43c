SELECT StockCode AS stock_code, ingestion_date, CAST(count(DISTINCT UnitPrice) AS BIGINT) AS distinct_prices,
       min(UnitPrice) AS min_price, max(UnitPrice) AS max_price,
       CAST(round(avg(UnitPrice), 6) AS DOUBLE) AS mean_price, CAST(count(*) AS BIGINT) AS row_count
FROM silver_products WHERE StockCode IS NOT NULL
GROUP BY StockCode, ingestion_date HAVING count(DISTINCT UnitPrice) > 1
