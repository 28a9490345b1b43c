SELECT c.country, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE coalesce(f.is_cancellation, false)) AS BIGINT) AS cancellation_lines,
       CAST(round(count(*) FILTER (WHERE coalesce(f.is_cancellation, false)) * 100.0 / count(*), 2) AS DOUBLE)
         AS cancellation_line_pct,
       CAST(round(sum(CAST(f.revenue AS DECIMAL(38, 6))) FILTER (WHERE coalesce(f.is_cancellation, false)), 2)
            AS DOUBLE) AS cancelled_revenue,
       CAST(round(sum(CAST(f.revenue AS DECIMAL(38, 6))), 2) AS DOUBLE) AS net_revenue
FROM fact_orders f JOIN dim_customer c ON c.is_current AND c.customer_key = f.customer_key
GROUP BY c.country
