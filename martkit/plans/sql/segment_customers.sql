WITH customers AS (
SELECT c.customer_id,
       max(d.full_date) FILTER (WHERE NOT f.is_cancellation) AS last_order_date,
       count(DISTINCT f.invoice_no) FILTER (WHERE NOT f.is_cancellation) AS invoices,
       CAST(round(coalesce(sum(CAST(f.revenue AS DECIMAL(38, 6))), 0), 2) AS DOUBLE) AS net_revenue
FROM fact_orders f JOIN dim_customer c ON c.customer_key = f.customer_key
JOIN (SELECT date_key, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS full_date FROM dim_date) d ON d.date_key = f.date_key
WHERE f.customer_key <> -1
GROUP BY c.customer_id
HAVING bool_or(NOT f.is_cancellation)
)
SELECT customer_id, last_order_date, CAST(invoices AS BIGINT) AS invoices, net_revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY net_revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM customers
