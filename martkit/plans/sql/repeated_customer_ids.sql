SELECT CustomerID AS customer_id, ingestion_date, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT Country) AS BIGINT) AS countries
FROM customer_snapshots WHERE CustomerID IS NOT NULL
GROUP BY CustomerID, ingestion_date HAVING count(*) >= 2
