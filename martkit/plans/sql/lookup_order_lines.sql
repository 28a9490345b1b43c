WITH bad AS (
  SELECT DISTINCT trim(InvoiceNo, ' ') AS inv
  FROM order_lines
  WHERE (Quantity IS NOT NULL AND NOT coalesce(regexp_full_match(Quantity, ' *[+-]?[0-9]+ *')
                                               AND TRY_CAST(trim(Quantity, ' ') AS INTEGER) IS NOT NULL, false))
     OR (InvoiceDate IS NOT NULL AND NOT coalesce(
          regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
          AND try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') IS NOT NULL, false))
)
SELECT InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID, ingestion_date, ingestion_hour
FROM order_lines WHERE trim(InvoiceNo, ' ') IN (SELECT inv FROM bad WHERE inv IS NOT NULL)
