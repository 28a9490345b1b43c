WITH amb_p AS (
  SELECT DISTINCT StockCode FROM silver_products WHERE StockCode IS NOT NULL AND UnitPrice IS NOT NULL
  GROUP BY StockCode, ingestion_date HAVING count(DISTINCT UnitPrice) >= 2
), amb_c AS (
  SELECT DISTINCT CustomerID FROM silver_customers WHERE CustomerID IS NOT NULL AND Country IS NOT NULL
  GROUP BY CustomerID, ingestion_date HAVING count(DISTINCT Country) >= 2
), t AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE StockCode IN (SELECT StockCode FROM amb_p)) AS prod,
         count(*) FILTER (WHERE CustomerID IN (SELECT CustomerID FROM amb_c)) AS cust
  FROM silver_orders
)
SELECT 'product' AS entity, CAST(prod AS BIGINT) AS affected_lines, CAST(total AS BIGINT) AS total_lines,
       CASE WHEN total > 0 THEN round(prod * 100.0 / total, 2) END AS pct FROM t
UNION ALL
SELECT 'customer', cust, total, CASE WHEN total > 0 THEN round(cust * 100.0 / total, 2) END FROM t
