SELECT Country AS country, CAST(count(*) AS BIGINT) AS row_count
FROM customer_snapshots GROUP BY Country ORDER BY row_count DESC, country ASC NULLS LAST LIMIT 10
