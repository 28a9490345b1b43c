SELECT StockCode, Description, UnitPrice, ingestion_date, 'unit_price' AS reason
FROM product_snapshots
WHERE UnitPrice IS NOT NULL
  AND NOT coalesce(regexp_full_match(trim(UnitPrice, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                   AND TRY_CAST(trim(UnitPrice, ' ') AS DOUBLE) IS NOT NULL, false)
