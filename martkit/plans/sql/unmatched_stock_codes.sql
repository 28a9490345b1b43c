SELECT o.StockCode AS stock_code, CAST(count(*) AS BIGINT) AS line_count,
       upper(trim(o.StockCode, ' ')) IN (SELECT upper(trim(StockCode, ' ')) FROM product_snapshots
                                         WHERE StockCode IS NOT NULL) AS matches_after_normalising
FROM order_lines o
WHERE o.StockCode IS NOT NULL
  AND o.StockCode NOT IN (SELECT StockCode FROM product_snapshots WHERE StockCode IS NOT NULL)
GROUP BY o.StockCode
