SELECT Description AS description, CAST(count(*) AS BIGINT) AS row_count
FROM product_snapshots WHERE Description IS NOT NULL AND Description <> upper(Description)
GROUP BY Description ORDER BY row_count DESC, description ASC LIMIT 20
