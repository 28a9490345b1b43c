SELECT CAST(ingestion_date - CAST(InvoiceDate AS DATE) AS INTEGER) AS delay_days,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS invoices
FROM silver_orders WHERE InvoiceDate IS NOT NULL
GROUP BY 1
