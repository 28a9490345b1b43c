SELECT c.customer_id, c.country,
       CAST(strptime(CAST(min(f.date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS first_order_date,
       strftime(CAST(strptime(CAST(min(f.date_key) AS VARCHAR), '%Y%m%d') AS DATE), '%Y-%m') AS cohort_month,
       CAST(count(DISTINCT f.invoice_no) AS BIGINT) AS invoices, CAST(count(*) AS BIGINT) AS lines,
       CAST(round(sum(CAST(f.revenue AS DECIMAL(38, 6))), 2) AS DOUBLE) AS net_revenue
FROM fact_orders f JOIN dim_customer c ON c.is_current AND c.customer_key = f.customer_key
WHERE f.customer_key <> -1
GROUP BY c.customer_id, c.country
