WITH months AS (
  SELECT customer_key, count(DISTINCT (date_key // 100)) AS n
  FROM fact_orders WHERE customer_key <> -1 AND date_key IS NOT NULL
  GROUP BY customer_key
)
SELECT c.country, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       CAST(round(count(*) FILTER (WHERE n >= 2) * 100.0 / count(*), 2) AS DOUBLE) AS repeat_pct
FROM months JOIN dim_customer c ON c.is_current AND c.customer_key = months.customer_key
GROUP BY c.country
