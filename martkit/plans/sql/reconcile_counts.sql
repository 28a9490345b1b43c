SELECT step, CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_out AS BIGINT) AS rows_out,
       CAST(rows_in - rows_out AS BIGINT) AS rows_removed
FROM (
  SELECT 'clean_customers' AS step, (SELECT count(*) FROM customer_snapshots) AS rows_in,
         (SELECT count(*) FROM silver_customers) AS rows_out
  UNION ALL SELECT 'clean_products', (SELECT count(*) FROM product_snapshots), (SELECT count(*) FROM silver_products)
  UNION ALL SELECT 'clean_orders', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM silver_orders)
  UNION ALL SELECT 'build_dim_customer', (SELECT count(*) FROM silver_customers),
                   (SELECT count(*) FROM dim_customer WHERE customer_key <> -1)
  UNION ALL SELECT 'build_dim_product', (SELECT count(*) FROM silver_products), (SELECT count(*) FROM dim_product)
  UNION ALL SELECT 'build_fact_orders', (SELECT count(*) FROM silver_orders), (SELECT count(*) FROM fact_orders)
)
