SELECT 'dim_customer' AS table_name, 'customer_key' AS key_column, customer_key AS key_value,
       CAST(count(*) AS BIGINT) AS row_count
FROM dim_customer GROUP BY customer_key HAVING count(*) >= 2
UNION ALL
SELECT 'dim_product', 'product_key', product_key, count(*) FROM dim_product GROUP BY product_key HAVING count(*) >= 2
UNION ALL
SELECT 'fact_orders', 'order_key', order_key, count(*) FROM fact_orders GROUP BY order_key HAVING count(*) >= 2
