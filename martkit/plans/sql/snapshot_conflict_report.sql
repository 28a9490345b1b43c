SELECT 'customer' AS entity, CustomerID AS business_key, ingestion_date,
       CAST(count(*) AS BIGINT) AS states, CAST(sum(n) AS BIGINT) AS row_count
FROM (SELECT CustomerID, ingestion_date, Country, count(*) AS n
      FROM silver_customers WHERE CustomerID IS NOT NULL
      GROUP BY CustomerID, ingestion_date, Country)
GROUP BY CustomerID, ingestion_date HAVING count(*) > 1
UNION ALL
SELECT 'product', StockCode, ingestion_date, CAST(count(*) AS BIGINT), CAST(sum(n) AS BIGINT)
FROM (SELECT StockCode, ingestion_date, Description, UnitPrice, count(*) AS n
      FROM silver_products WHERE StockCode IS NOT NULL
      GROUP BY StockCode, ingestion_date, Description, UnitPrice)
GROUP BY StockCode, ingestion_date HAVING count(*) > 1
