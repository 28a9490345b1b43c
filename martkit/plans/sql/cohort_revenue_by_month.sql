WITH cm AS (
  SELECT customer_key, (date_key // 10000) * 12 + (date_key // 100) % 100 - 1 AS m,
         count(*) AS lines, sum(CAST(revenue AS DECIMAL(38, 6))) AS rev
  FROM fact_orders WHERE customer_key <> -1 AND date_key IS NOT NULL
  GROUP BY 1, 2
), c AS (
  SELECT *, min(m) OVER (PARTITION BY customer_key) AS cohort FROM cm
)
SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS cohort_month,
       printf('%04d-%02d', m // 12, m % 12 + 1) AS order_month,
       CAST(m - cohort AS INTEGER) AS months_since_first,
       CAST(count(*) AS BIGINT) AS customers, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(round(sum(rev), 2) AS DOUBLE) AS net_revenue
FROM c GROUP BY cohort, m
