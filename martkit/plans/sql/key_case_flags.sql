SELECT StockCode AS stock_code, bool_or(Description = upper(Description)) AS has_upper,
       bool_or(Description <> upper(Description)) AS has_other,
       CASE WHEN bool_or(Description = upper(Description)) AND bool_or(Description <> upper(Description)) THEN 'mixed'
            WHEN bool_or(Description <> upper(Description)) THEN 'never_upper' ELSE 'upper_only' END AS category
FROM product_snapshots WHERE StockCode IS NOT NULL AND Description IS NOT NULL
GROUP BY StockCode
