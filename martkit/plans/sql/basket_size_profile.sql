WITH inv AS (
  SELECT invoice_no, customer_key, count(DISTINCT product_key) AS n, count(*) AS lines,
         sum(CAST(revenue AS DECIMAL(38, 6))) AS rev
  FROM fact_orders WHERE invoice_no IS NOT NULL
  GROUP BY invoice_no, customer_key
)
SELECT c.country,
       CASE WHEN n = 1 THEN '1' WHEN n < 5 THEN '2-4' WHEN n < 10 THEN '5-9'
            WHEN n < 20 THEN '10-19' ELSE '20+' END AS basket_size,
       CAST(count(*) AS BIGINT) AS invoices, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(round(sum(rev), 2) AS DOUBLE) AS net_revenue
FROM inv JOIN dim_customer c ON c.is_current AND c.customer_key = inv.customer_key
GROUP BY 1, 2
