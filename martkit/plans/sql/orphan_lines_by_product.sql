SELECT o.* FROM order_lines o
WHERE o.StockCode IS NULL
   OR upper(trim(o.StockCode, ' ')) NOT IN (SELECT upper(trim(StockCode, ' ')) FROM product_snapshots
                                            WHERE StockCode IS NOT NULL)
