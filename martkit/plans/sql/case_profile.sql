SELECT Description = upper(Description) AS is_upper, CAST(count(*) AS BIGINT) AS row_count
FROM product_snapshots GROUP BY 1
