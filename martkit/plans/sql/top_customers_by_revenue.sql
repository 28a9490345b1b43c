SELECT c.customer_id, c.country,
       CAST(round(sum(CAST(f.revenue AS DECIMAL(38, 6))), 2) AS DOUBLE) AS net_revenue,
       CAST(sum(f.quantity) AS BIGINT) AS net_quantity,
       CAST(count(DISTINCT f.invoice_no) AS BIGINT) AS invoices,
       CAST(count(*) AS BIGINT) AS lines
FROM fact_orders f JOIN dim_customer c ON c.is_current AND c.customer_key = f.customer_key
WHERE f.customer_key <> -1
GROUP BY c.customer_id, c.country
HAVING sum(f.revenue) IS NOT NULL
ORDER BY net_revenue DESC, c.customer_id ASC LIMIT 10
