SELECT 'dim_customer' AS dimension, customer_id AS business_key, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(*) FILTER (WHERE is_current) AS BIGINT) AS current_rows
FROM dim_customer GROUP BY customer_id HAVING count(*) FILTER (WHERE is_current) <> 1
UNION ALL
SELECT 'dim_product', stock_code, count(*), count(*) FILTER (WHERE is_current)
FROM dim_product GROUP BY stock_code HAVING count(*) FILTER (WHERE is_current) <> 1
