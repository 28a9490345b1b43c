WITH p AS (
  SELECT *,
         Quantity IS NOT NULL AND NOT coalesce(regexp_full_match(Quantity, ' *[+-]?[0-9]+ *')
                                               AND TRY_CAST(trim(Quantity, ' ') AS INTEGER) IS NOT NULL, false) AS bad_q,
         InvoiceDate IS NOT NULL AND NOT coalesce(
             regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
             AND try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') IS NOT NULL, false) AS bad_t
  FROM order_lines
)
SELECT InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID, ingestion_date, ingestion_hour,
       CASE WHEN bad_q AND bad_t THEN 'quantity,invoice_date' WHEN bad_q THEN 'quantity'
            ELSE 'invoice_date' END AS reason
FROM p WHERE bad_q OR bad_t
