SELECT upper(trim(StockCode, ' ')) AS stock_code, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE CustomerID IS NULL) AS BIGINT) AS lines_without_customer,
       CAST(count(*) FILTER (WHERE CustomerID IS NOT NULL) AS BIGINT) AS lines_with_customer
FROM order_lines
WHERE (CASE WHEN regexp_full_match(Quantity, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(Quantity, ' ') AS INTEGER) END) <= 0
  AND NOT coalesce(starts_with(trim(InvoiceNo, ' '), 'C'), false)
GROUP BY 1
